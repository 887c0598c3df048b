"""Small hand-computed cases for boundary rules: rounding, ties, NULLs, pairs and windows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tavola.plans import delivery, loyalty, restaurant, retail, segment, subscription
from tavola.sources.tables import current_orders
from tests.conftest import frame

T0 = dt.datetime(2021, 3, 1, 12, 0)


def order(order_id, status="completed", amount="1.00", channel="dine_in", updated=T0, **extra):
    row = {"order_id": order_id, "customer_id": extra.pop("customer_id", 1), "channel": channel,
           "order_datetime": extra.pop("order_datetime", T0), "total_amount": None if amount is None else D(amount),
           "order_status": status, "updated_at": updated}
    row.update(extra)
    return row


def test_latest_version_wins_and_status_is_normalised(spark):
    feed = frame(spark, "food_orders", [
        order(1, "pending", "5.00", updated=T0),
        order(1, " Completed", "7.00", updated=T0 + dt.timedelta(days=3)),
        order(1, " Completed", "7.00", updated=T0 + dt.timedelta(days=3)),
        order(2, "COMPLETED", "1.00"),
        order(3, None, "9.00"),
    ])
    rows = restaurant.total_revenue(current_orders(feed)).collect()
    assert rows[0].total_revenue == D("8.00")
    assert restaurant.completed_orders(current_orders(feed)).collect()[0].total_completed_orders == 2


def test_no_completed_orders_gives_null_and_zero(spark):
    feed = frame(spark, "food_orders", [order(1, "pending")])
    assert restaurant.total_revenue(current_orders(feed)).collect()[0].total_revenue is None
    assert restaurant.completed_orders(current_orders(feed)).collect()[0].total_completed_orders == 0
    assert restaurant.avg_order_value(current_orders(feed)).collect()[0].avg_order_value is None


def test_mean_rounds_exact_half_away_from_zero(spark):
    feed = frame(spark, "food_orders", [order(1, amount="1.00"), order(2, amount="1.01")])
    assert restaurant.avg_order_value(current_orders(feed)).collect()[0].avg_order_value == D("1.01")


def test_peak_hour_tie_goes_to_earlier_hour(spark):
    feed = frame(spark, "food_orders", [
        order(1, amount="3.00", order_datetime=dt.datetime(2021, 1, 1, 18)),
        order(2, amount="3.00", order_datetime=dt.datetime(2021, 1, 1, 9)),
    ])
    row = restaurant.peak_hour(current_orders(feed)).collect()
    assert [(r.hour_of_day, r.revenue) for r in row] == [(9, D("3.00"))]


def test_lost_customer_null_counts_once(spark):
    feed = frame(spark, "food_orders", [
        order(1, customer_id=None, order_datetime=dt.datetime(2020, 5, 1)),
        order(2, customer_id=7, order_datetime=dt.datetime(2020, 5, 1)),
        order(3, customer_id=7, order_datetime=dt.datetime(2021, 5, 1)),
        order(4, customer_id=8, order_datetime=dt.datetime(2020, 5, 1)),
    ])
    assert restaurant.lost_customers(current_orders(feed)).collect()[0].customers_lost == 2


def _purchases(spark):
    products = frame(spark, "product_master", [
        {"product_id": 1, "product_name": "sushi", "category_name": "mains", "kind": "menu", "list_price": D("10.00")},
        {"product_id": 2, "product_name": "curry", "category_name": "mains", "kind": "menu", "list_price": D("15.00")},
    ])
    join = dt.date(2021, 1, 10)
    log = frame(spark, "purchase_log", [
        {"customer_id": 1, "order_date": join - dt.timedelta(days=1), "product_id": 2},
        {"customer_id": 1, "order_date": join, "product_id": 1},
        {"customer_id": 1, "order_date": join, "product_id": 1},
        {"customer_id": 1, "order_date": join + dt.timedelta(days=6), "product_id": 1},
        {"customer_id": 1, "order_date": join + dt.timedelta(days=7), "product_id": 1},
        {"customer_id": 1, "order_date": join, "product_id": None},
    ])
    members = frame(spark, "loyalty_members", [{"customer_id": 1, "join_date": join},
                                               {"customer_id": 2, "join_date": None}])
    return log, products, members


def test_first_items_keep_duplicates(spark):
    log, products, members = _purchases(spark)
    rows = loyalty.first_items(log, products).collect()
    assert sorted((r.customer_id, r.product_name) for r in rows) == [(1, "curry")]
    after = loyalty.first_items_after_joining(log, products, members).collect()
    assert sorted((r.product_name, r.order_date.day) for r in after) == [("sushi", 10), ("sushi", 10)]


def test_last_items_before_joining_excludes_join_day(spark):
    log, products, members = _purchases(spark)
    rows = loyalty.last_items_before_joining(log, products, members).collect()
    assert [(r.product_name, r.order_date.day) for r in rows] == [("curry", 9)]


def test_first_week_points_cover_days_zero_to_six(spark):
    log, products, members = _purchases(spark)
    rows = loyalty.first_week_points(log, products, members).collect()
    assert [(r.product_name, r.points) for r in rows] == [("sushi", D("600.00"))]


def trip(trip_id, order_id, minutes_seconds, runner=1):
    pickup = T0
    drop = None if minutes_seconds is None else pickup + dt.timedelta(seconds=minutes_seconds)
    return {"trip_id": trip_id, "runner_id": runner, "runner_name": "r", "order_id": order_id,
            "pickup_time": pickup, "dropoff_time": drop}


def test_time_buckets_truncate_and_place_nulls_last(spark):
    orders = current_orders(frame(spark, "food_orders", [order(i, channel="delivery") for i in range(1, 5)]))
    trips = frame(spark, "courier_trips", [trip(1, 1, 10 * 60 + 59), trip(2, 2, -180), trip(3, 3, 11 * 60),
                                           trip(4, 4, None)])
    rows = delivery.time_buckets(orders, trips).collect()
    assert [(r.bucket, r.orders_count) for r in rows] == [("0-10", 2), ("11-20", 1), ("46+", 1)]


def test_late_rate_counts_nulls_as_on_time(spark):
    promise = T0 + dt.timedelta(minutes=30)
    orders = current_orders(frame(spark, "food_orders", [
        order(i, channel="delivery", promised_delivery_datetime=promise) for i in range(1, 4)]))
    trips = frame(spark, "courier_trips", [trip(1, 1, 31 * 60), trip(2, 2, 30 * 60), trip(3, 3, None)])
    assert delivery.late_rate(orders, trips).collect()[0].pct_late_deliveries == D("33.33")


def test_rating_counts_lines_or_distinct_orders(spark):
    feed = frame(spark, "food_orders", [order(1, channel="delivery", rating=5), order(2, channel="delivery", rating=2)])
    lines = frame(spark, "order_lines", [
        {"line_id": 1, "order_id": 1, "menu_item_id": 9, "quantity": 1, "item_price": D("1.00")},
        {"line_id": 2, "order_id": 1, "menu_item_id": 9, "quantity": 1, "item_price": D("1.00")},
        {"line_id": 3, "order_id": 2, "menu_item_id": 9, "quantity": 1, "item_price": D("1.00")},
    ])
    products = frame(spark, "product_master", [{"product_id": 9, "product_name": "pizza", "category_name": "c",
                                                 "kind": "menu", "list_price": D("1.00")}])
    dlv = current_orders(feed)
    by_line = delivery.top_rated_products(dlv, lines, products).collect()[0]
    by_order = delivery.top_rated_products_distinct(dlv, lines, products).collect()[0]
    assert (by_line.avg_rating, by_line.rating_count) == (D("4.00"), 3)
    assert (by_order.avg_rating, by_order.rating_count) == (D("4.00"), 2)


def test_price_change_window_edges(spark):
    change = dt.date(2021, 6, 1)
    feed = frame(spark, "food_orders", [
        order(1, channel="delivery", rating=1, order_datetime=dt.datetime(2021, 3, 3)),  # change - 90 days, 00:00
        order(2, channel="delivery", rating=3, order_datetime=dt.datetime(2021, 6, 1)),
        order(3, channel="delivery", rating=5, order_datetime=dt.datetime(2021, 8, 30, 0, 1)),
    ])
    lines = frame(spark, "order_lines", [
        {"line_id": i, "order_id": i, "menu_item_id": 9, "quantity": 1, "item_price": D("1.00")} for i in (1, 2, 3)])
    changes = frame(spark, "price_changes", [{"product_id": 9, "change_date": change, "old_price": D("1.00"),
                                              "new_price": D("2.00")}])
    row = delivery.price_change_ratings(current_orders(feed), lines, changes).collect()[0]
    assert (row.avg_rating_before, row.avg_rating_after) == (D("1.00"), D("3.00"))


def test_new_vs_returning_uses_lowest_order_id(spark):
    feed = frame(spark, "food_orders", [
        order(1, channel="delivery", customer_id=5, order_datetime=dt.datetime(2021, 3, 5)),
        order(2, channel="delivery", customer_id=5, order_datetime=dt.datetime(2021, 2, 5)),
        order(3, channel="delivery", customer_id=5, order_datetime=dt.datetime(2021, 2, 6)),
    ])
    rows = delivery.new_vs_returning(current_orders(feed)).collect()
    assert [(r.year_month, r.new_customers, r.returning_customers) for r in rows] == [
        ("2021-02", 0, 2), ("2021-03", 1, 0)]


def plan(customer, plan_id, day):
    return {"customer_id": customer, "plan_id": plan_id, "plan_name": str(plan_id), "start_date": day}


def test_downgrades_count_moves(spark):
    d0 = dt.date(2020, 1, 1)
    history = frame(spark, "plan_history", [plan(1, p, d0 + dt.timedelta(days=i)) for i, p in enumerate([2, 1, 2, 1])])
    assert subscription.downgrades(history).collect()[0].downgraded_customers == 2


def test_trial_then_churn_converts(spark):
    history = frame(spark, "plan_history", [plan(1, 0, dt.date(2020, 1, 1)), plan(1, 4, dt.date(2020, 1, 8))])
    assert subscription.trial_conversions(history).collect()[0].customers_paid_after_trial == 1


def test_basic_to_pro_gap_can_be_negative(spark):
    history = frame(spark, "plan_history", [plan(1, 2, dt.date(2020, 3, 1)), plan(1, 1, dt.date(2020, 3, 11))])
    assert subscription.avg_days_basic_to_pro(history).collect()[0].avg_days_basic_to_pro == D("-10")


def test_annual_bins_labels_are_shifted_by_one(spark):
    start = dt.date(2020, 6, 1)
    rows = []
    for customer, gap in enumerate([-1, 0, 29, 30]):
        rows += [plan(customer, 0, start), plan(customer, 3, start + dt.timedelta(days=gap))]
    out = subscription.days_to_annual_bins(frame(spark, "plan_history", rows)).collect()
    assert [(r.day_range, r.customers_count) for r in out] == [("-29-0 days", 1), ("1-30 days", 2),
                                                                ("31-60 days", 1)]


def test_pair_counts_multiply_repeats(spark):
    start = dt.date(2020, 6, 1)
    rows = [plan(1, 0, start), plan(1, 0, start + dt.timedelta(days=40)),
            plan(1, 3, start + dt.timedelta(days=10)), plan(1, 3, start + dt.timedelta(days=100))]
    history = frame(spark, "plan_history", rows)
    bins = {r.day_range: r.customers_count for r in subscription.days_to_annual_bins(history).collect()}
    # gaps: 10, 100, -30, 60
    assert bins == {"1-30 days": 1, "91-120 days": 1, "-29-0 days": 1, "61-90 days": 1}
    mean = subscription.avg_days_to_annual(history).collect()[0].avg_days_to_annual
    assert mean == D("35")


def test_discount_impact_examples(spark):
    one = frame(spark, "shop_lines", [{"txn_id": 1, "prod_id": 1, "qty": 2, "price": D("8.00"), "discount": D("0.20"),
                                       "txn_date": T0}])
    row = retail.discount_impact(one).collect()[0]
    assert (row.revenue_with_discount, row.revenue_without_discount, row.discount_impact) == (
        D("16.00"), D("20.00"), D("-4.00"))
    two = one.unionByName(frame(spark, "shop_lines", [{"txn_id": 2, "prod_id": 1, "qty": 1, "price": D("5.00"),
                                                       "discount": D("1.00"), "txn_date": T0}]))
    row = retail.discount_impact(two).collect()[0]
    assert (row.revenue_with_discount, row.revenue_without_discount, row.discount_impact) == (
        D("21.00"), D("20.00"), D("1.00"))


def test_discount_impact_empty_input_gives_one_row(spark):
    empty = frame(spark, "shop_lines", [])
    rows = retail.discount_impact(empty).collect()
    assert len(rows) == 1 and rows[0].revenue_with_discount is None


def test_month_labels_sort_by_calendar_with_bad_labels_first(spark):
    metrics = frame(spark, "segment_metrics", [
        {"segment_id": 1, "month_year": m, "interest_score": D("1.00"), "composition": D("1.00"), "ranking": 1,
         "num_customers": 1} for m in ["April 2019", "July 2018", "n/a"]])
    assert [r.month_year for r in segment.months(metrics).collect()] == ["n/a", "July 2018", "April 2019"]


def test_rank_range_and_always_top_ranked(spark):
    def row(seg, month, rank):
        return {"segment_id": seg, "month_year": month, "interest_score": D("1.00"), "composition": D("1.00"),
                "ranking": rank, "num_customers": 1}

    metrics = frame(spark, "segment_metrics", [row(1, "May 2020", 1), row(1, "June 2020", 9),
                                                row(2, "May 2020", 1), row(2, "June 2020", 1),
                                                row(3, "July 2020", 5)])
    ranges = {r.segment_id: (r.worst_rank, r.best_rank, r.rank_improvement)
              for r in segment.rank_range(metrics).collect()}
    assert ranges == {1: (9, 1, 8)}
    assert segment.always_top_ranked(metrics).collect() == []


def test_recurring_revenue_follows_plan_changes_within_a_month(spark):
    plans = [(1, 1, "8.50", (2021, 3, 5)), (1, 2, "17.00", (2021, 4, 20)), (1, 3, "170.00", (2021, 5, 31)), (2, 4, None, (2021, 3, 1))]
    history = frame(spark, "plan_history", [{"customer_id": customer, "plan_id": plan, "plan_name": "x", "price": price and D(price),
                                             "start_date": dt.date(*day)} for customer, plan, price, day in plans])
    assert [tuple(row) for row in subscription.monthly_recurring_revenue(history).collect()] == [
        ("2021-03", D("8.50")), ("2021-04", D("17.00")), ("2021-05", D("14.17"))]


def test_busy_minutes_split_at_hours_and_overlaps_count_once(spark):
    times = [((11, 50), (12, 10)), ((12, 5), (12, 20)), ((12, 6), (12, 7)), ((13, 0), (13, 0)), ((14, 0), None)]
    at = lambda time: time and dt.datetime(2021, 3, 1, *time)
    trips = frame(spark, "courier_trips", [{"trip_id": k, "runner_id": 1, "order_id": k, "runner_name": "x", "pickup_time": at(start),
                                            "dropoff_time": at(end)} for k, (start, end) in enumerate(times)])
    assert [tuple(row) for row in delivery.runner_utilisation(trips).collect()] == [(1, 11, D("10.00")), (1, 12, D("20.00"))]


def test_status_white_space_and_month_labels(spark):
    from tavola.functions.columns import parse_month_label, status_is

    statuses = spark.createDataFrame([("\tCompleted\n",), (" completed",), ("com pleted",), (None,)], "s string")
    assert [row[0] for row in statuses.select(status_is("completed", "s")).collect()] == [True, True, False, False]
    labels = spark.createDataFrame([("July 2020",), ("July +12020",), ("July 20",), (None,)], "m string")
    assert [row[0] for row in labels.select(parse_month_label("m")).collect()] == [dt.date(2020, 7, 1), None, None, None]
