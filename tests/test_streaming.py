"""Streaming jobs end at the batch answer, count each row once across restarts, and let
late order versions move orders between states and months. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from tavola.plans import restaurant
from tavola.sources.tables import current_orders
from tavola.streaming.revenue import LateDeliveryAlertStream, MonthlyOrderRevenueStream, ShopHourlyRevenueStream
from tests.conftest import frame, write_table


def version(order_id, status, month, updated_days, amount="10.00"):
    return {"order_id": order_id, "customer_id": 1, "channel": "dine_in",
            "order_datetime": dt.datetime(2021, month, 2, 12), "total_amount": None if amount is None else D(amount),
            "order_status": status, "updated_at": dt.datetime(2021, 6, 1) + dt.timedelta(days=updated_days)}


def test_monthly_revenue_follows_late_versions(spark, scratch):
    landing = os.path.join(scratch, "orders")
    first = [version(1, "completed", 1, 0), version(2, "completed", 2, 0, "5.00"), version(3, "pending", 3, 0)]
    write_table(spark, landing, "food_orders", first, "part-1")
    stream = MonthlyOrderRevenueStream(landing, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream.run(spark)
    # Order 1 is cancelled later, order 3 completes (moving to March), an old copy of 2 arrives.
    second = [version(1, "cancelled", 1, 3), version(3, "Completed", 3, 2, None), version(2, "pending", 2, -5)]
    write_table(spark, landing, "food_orders", second, "part-2")
    stream.run(spark)
    stream.run(spark)
    got = [(r.year_month, r.monthly_revenue, r.orders_count) for r in stream.read(spark).collect()]
    assert got == [("2021-02", D("5.00"), 1), ("2021-03", None, 1)]

    batch = restaurant.monthly_revenue(current_orders(frame(spark, "food_orders", first + second))).collect()
    assert [(r.year_month, r.monthly_revenue) for r in batch] == [(m, v) for m, v, _ in got]


def test_hourly_revenue_counts_late_lines_once(spark, scratch):
    landing = os.path.join(scratch, "lines")

    def line(hour, minute, price):
        return {"txn_id": 1, "prod_id": 1, "qty": 2, "price": D(price), "discount": D("0.00"), "member": True,
                "txn_date": dt.datetime(2021, 1, 1, hour, minute)}

    write_table(spark, landing, "shop_lines", [line(10, 5, "1.00"), line(10, 59, "2.00"), line(11, 0, "3.00")],
                "part-1")
    stream = ShopHourlyRevenueStream(landing, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream.run(spark)
    write_table(spark, landing, "shop_lines", [line(10, 30, "1.00"), line(10, 30, "1.00")], "part-2")
    stream.run(spark)
    stream.run(spark)
    got = [(r.window_start.hour, r.revenue, r.lines) for r in stream.read(spark).collect()]
    assert got == [(10, D("10.00"), 4), (11, D("6.00"), 1)]


def test_late_alerts_emit_each_trip_once(spark, scratch):
    src = os.path.join(scratch, "src")
    promise = dt.datetime(2021, 1, 1, 12, 30)
    orders = write_table(spark, src, "food_orders", [
        {"order_id": 1, "channel": "delivery", "order_datetime": promise, "order_status": "pending",
         "promised_delivery_datetime": dt.datetime(2021, 1, 1, 11), "updated_at": promise},
        {"order_id": 1, "channel": "delivery", "order_datetime": promise, "order_status": "completed",
         "promised_delivery_datetime": promise, "updated_at": promise + dt.timedelta(hours=1)},
    ])
    landing = os.path.join(scratch, "trips")

    def trip(trip_id, drop):
        return {"trip_id": trip_id, "runner_id": 4, "runner_name": "r", "order_id": 1,
                "pickup_time": promise - dt.timedelta(minutes=20), "dropoff_time": drop}

    write_table(spark, landing, "courier_trips", [trip(1, promise + dt.timedelta(minutes=12, seconds=59)),
                                                  trip(2, promise)], "part-1")
    stream = LateDeliveryAlertStream(landing, orders, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream.run(spark)
    write_table(spark, landing, "courier_trips", [trip(3, None)], "part-2")
    stream.run(spark)
    stream.run(spark)
    assert [(r.trip_id, r.minutes_late) for r in stream.read(spark).collect()] == [(1, 12)]


def test_late_alert_follows_when_the_order_arrives_after_the_trip(spark, scratch):
    landing, trips = os.path.join(scratch, "orders"), os.path.join(scratch, "trips")
    promise = dt.datetime(2021, 1, 1, 12)

    def order(order_id):
        return {"order_id": order_id, "order_datetime": promise, "promised_delivery_datetime": promise, "updated_at": promise}

    write_table(spark, landing, "food_orders", [order(1)], "part-1")
    write_table(spark, trips, "courier_trips", [
        {"trip_id": i, "runner_id": 4, "runner_name": "r", "order_id": i, "pickup_time": promise,
         "dropoff_time": promise + dt.timedelta(minutes=i)} for i in (1, 2, 3)], "part-1")
    stream = LateDeliveryAlertStream(trips, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream.run(spark)
    assert [r.trip_id for r in stream.read(spark).collect()] == [1]
    write_table(spark, landing, "food_orders", [order(2)], "part-2")
    stream.run(spark)
    stream.run(spark)
    assert sorted((r.trip_id, r.minutes_late) for r in stream.read(spark).collect()) == [(1, 1), (2, 2)]


def test_late_alert_follows_when_a_later_version_promised_less_time(spark, scratch):
    orders, trips = os.path.join(scratch, "orders"), os.path.join(scratch, "trips")
    placed = dt.datetime(2021, 1, 1, 12)

    def version(order_id, promised, updated):
        return {"order_id": order_id, "order_datetime": placed, "updated_at": placed + dt.timedelta(minutes=updated),
                "promised_delivery_datetime": placed + dt.timedelta(minutes=promised)}

    write_table(spark, orders, "food_orders", [version(1, 60, 0), version(2, 60, 0), version(3, 20, 0)], "part-1")
    write_table(spark, trips, "courier_trips", [
        {"trip_id": 10 * i, "runner_id": 4, "runner_name": "r", "order_id": i, "pickup_time": placed,
         "dropoff_time": placed + dt.timedelta(minutes=30)} for i in (1, 2, 3)], "part-1")
    stream = LateDeliveryAlertStream(trips, orders, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    stream.run(spark)
    assert [(r.trip_id, r.minutes_late) for r in stream.read(spark).collect()] == [(30, 10)]
    # Less time for order 1; an outdated version of order 2; order 3 was alerted and stays so.
    write_table(spark, orders, "food_orders", [version(1, 25, 5), version(2, 10, -5), version(3, 90, 5)], "part-2")
    stream.run(spark)
    write_table(spark, orders, "food_orders", [version(1, 5, 9), version(3, 5, 9)], "part-3")
    stream.run(spark)
    assert sorted((r.trip_id, r.minutes_late) for r in stream.read(spark).collect()) == [(10, 5), (30, 10)]
