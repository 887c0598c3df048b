"""Hand-computed cases of payments, survival, trips under way and order totals. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tavola.jobs import tables
from tavola.plans import delivery, operations, restaurant, subscription
from tavola.sources.tables import current_orders, distinct_history
from tests.conftest import frame, write_table

PRICES = {0: "0.00", 1: "9.90", 2: "19.90", 3: "199.00", 4: None}


def plans(spark, *rows):
    return frame(spark, "plan_history", [
        {"customer_id": customer, "plan_id": plan, "plan_name": "x", "price": PRICES[plan] and D(PRICES[plan]), "start_date": dt.date.fromisoformat(day)}
        for customer, plan, day in rows])


def payments(spark, *rows, until="2021-12-31"):
    due = subscription.payment_schedule(distinct_history(plans(spark, *rows)), until)
    return sorted((r.customer_id, str(r.payment_date), r.plan_id, r.amount) for r in due.collect())


def test_payments_keep_their_day_of_the_month(spark):
    got = payments(spark, (1, 2, "2021-01-31"), (1, 3, "2021-04-30"), (1, 3, "2021-04-30"))
    assert got == [(1, "2021-01-31", 2, D("19.90")), (1, "2021-02-28", 2, D("19.90")), (1, "2021-03-31", 2, D("19.90")),
                   (1, "2021-04-30", 3, D("199.00"))]
    assert [day for _, day, *_ in payments(spark, (1, 3, "2020-02-29"), until="2024-03-01")] == [
        "2020-02-29", "2021-02-28", "2022-02-28", "2023-02-28", "2024-02-29"]


def test_payments_end_with_the_plan(spark):
    got = payments(spark, (1, 0, "2021-01-01"), (1, 1, "2021-01-08"), (1, 2, "2021-01-08"), (1, 4, "2021-03-08"), (2, 1, "2022-01-01"),
                   (3, 1, "2021-12-01"), until="2022-01-01")
    assert [(customer, day, plan) for customer, day, plan, _ in got] == [
        (1, "2021-01-08", 2), (1, "2021-02-08", 2), (2, "2022-01-01", 1), (3, "2021-12-01", 1), (3, "2022-01-01", 1)]


def test_survival_counts_those_who_stay(spark):
    rows = [(1, 0, "2021-01-01"), (1, 4, "2021-01-11"), (1, 1, "2021-02-01"), (2, 4, "2020-12-01"), (2, 1, "2021-01-01"), (2, 4, "2021-01-21"),
            (3, 1, "2021-01-16"), (3, 4, "2021-02-05"), (4, 4, "2021-01-01"), (5, 1, "2021-02-01")]
    got = subscription.survival(plans(spark, *rows, *rows), "2021-01-31").collect()
    assert [(r.days, r.at_risk, r.customers_lost) for r in got] == [(10, 3, 1), (20, 1, 1)]
    assert [r.surviving_share for r in got] == [pytest.approx(2 / 3), 0]


def trips(spark, *times):
    moment = lambda told: told and dt.datetime.fromisoformat(f"2021-05-{told}")
    return frame(spark, "courier_trips", [
        {"trip_id": k, "order_id": k, "runner_id": 1, "runner_name": "x", "pickup_time": moment(start), "dropoff_time": moment(end)}
        for k, (start, end) in enumerate(times)])


def peaks(found):
    return [(r.day.day, r.peak_trips, str(r.peak_start)[8:]) for r in found.collect()]


def test_trips_under_way_across_midnight(spark):
    got = peaks(delivery.peak_trips(trips(spark, ("01 23:50:00", "02 00:10:00"), ("02 00:05:00", "02 00:20:00"))))
    assert got == [(1, 1, "01 23:50:00"), (2, 2, "02 00:05:00")]


def test_cut_trips_ties_and_odd_times(spark):
    whole = [("03 10:00:00", "06 00:00:00"), ("03 11:00:30", "03 11:00:40"), ("03 12:00:00", "03 12:30:00"), (None, "03 12:10:00"),
             ("03 12:10:00", None), ("03 12:10:00", "03 12:10:00"), ("03 12:20:00", "03 12:10:00")]
    cut = [("03 10:00:00", "03 11:00:35"), ("03 11:00:35", "05 07:00:00"), ("05 07:00:00", "06 00:00:00"), *whole[1:]]
    expected = [(3, 2, "03 11:00:30"), (4, 1, "04 00:00:00"), (5, 1, "05 00:00:00")]
    assert peaks(delivery.peak_trips(trips(spark, *whole))) == expected
    assert peaks(delivery.peak_trips(trips(spark, *cut))) == expected


def test_orders_and_lines_that_disagree(spark):
    placed = lambda order, amount, day=1, status="pending": {
        "order_id": order, "channel": "dine_in", "order_datetime": dt.datetime(2021, 1, 1), "order_status": status,
        "total_amount": amount and D(amount), "updated_at": dt.datetime(2021, 1, day)}
    orders = frame(spark, "food_orders", [
        placed(1, "5.00"), placed(1, "7.00", 2), placed(2, "9.00"), placed(3, "4.00"), placed(4, None), placed(5, None), placed(7, "0.00")])
    lines = frame(spark, "order_lines", [
        {"line_id": k, "order_id": order, "menu_item_id": 1, "quantity": quantity, "item_price": D(price)}
        for k, (order, quantity, price) in enumerate([(1, 2, "3.50"), (2, 1, "8.00"), (2, None, "1.00"), (4, 1, "1.00"), (6, 3, "2.00"), (7, None, "2.00")])])
    got = {tuple(r) for r in operations.order_amount_reconciliation(current_orders(orders), lines).collect()}
    assert got == {(2, True, D("9.00"), D("8.00"), D("1.00")), (3, True, D("4.00"), None, None), (4, True, None, D("1.00"), None),
                   (6, False, None, D("6.00"), None)}


def test_late_versions_restate_a_month(spark):
    version = lambda order, placed, updated, status, amount="20.00": {
        "order_id": order, "channel": "dine_in", "order_datetime": dt.datetime.fromisoformat(placed), "order_status": status,
        "total_amount": amount and D(amount), "updated_at": dt.datetime.fromisoformat(updated)}
    feed = frame(spark, "food_orders", [
        version(1, "2021-03-31", "2021-03-31", "pending"), version(1, "2021-03-31", "2021-04-02", " Completed"),
        version(1, "2021-03-31", "2021-05-05", "cancelled"), version(2, "2021-06-30", "2021-06-30", "completed", "5.00"),
        version(2, "2021-07-01", "2021-07-01", "completed", "5.00"), version(3, "2021-03-01", "2021-03-01", "completed", None)])
    assert [tuple(row) for row in restaurant.revenue_restatements(feed).collect()] == [
        ("2021-03", "2021-04", D("20.00"), D("20.00")), ("2021-03", "2021-05", D("0.00"), D("-20.00")),
        ("2021-06", "2021-06", D("5.00"), D("5.00")), ("2021-06", "2021-07", D("0.00"), D("-5.00")), ("2021-07", "2021-07", D("5.00"), D("5.00"))]


def test_a_rerun_replaces_the_sales_table(spark, scratch):
    day = dt.datetime(2021, 1, 1)
    order = {"order_id": 1, "channel": "takeaway", "order_datetime": day, "order_status": "completed", "updated_at": day}
    write_table(spark, scratch, "food_orders", [order])
    write_table(spark, scratch, "order_lines", [{"line_id": k, "order_id": 1, "menu_item_id": 7, "quantity": q, "item_price": D(2)} for k, q in enumerate([3, None])])
    write_table(spark, scratch, "shop_lines", [{"txn_id": 1, "prod_id": 8, "qty": 2, "price": D("1.50"), "txn_date": day}] * 2)
    write_table(spark, scratch, "product_master", [{"product_id": 7, "product_name": "soup", "category_name": "menu", "kind": "menu", "list_price": D(2)}])
    shop = (day.date(), "shop", 8, None, None, 4, D("6.00"))
    for _ in range(2):
        got = {tuple(row) for row in tables.write_daily_sales(spark, scratch, f"{scratch}/sales").collect()}
        assert got == {(day.date(), "takeaway", 7, "soup", "menu", 3, D("6.00")), shop}
    write_table(spark, scratch, "food_orders", [order, order | {"order_status": "cancelled", "updated_at": day + dt.timedelta(days=9)}])
    assert [tuple(row) for row in tables.write_daily_sales(spark, scratch, f"{scratch}/sales").collect()] == [shop]
