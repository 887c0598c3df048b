"""Cross-query laws, partitioning invariance and physical-plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tavola.plans import delivery, restaurant, retail, subscription
from tavola.plans.report import ANALYSES
from tavola.sources.tables import Snapshot
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def snap(spark):
    return Snapshot(spark, data_dir("sf0.01"))


def total(frame, column):
    return frame.agg(F.sum(column)).collect()[0][0]


def test_calendar_rollups_add_up_to_totals(snap):
    orders = snap.get("current_orders")
    assert total(restaurant.weekday_orders(orders), "orders_count") == \
        restaurant.completed_orders(orders).collect()[0][0]
    assert total(restaurant.payment_mix(orders), "orders_count") == restaurant.completed_orders(orders).collect()[0][0]
    sales = snap.get("shop_lines")
    shop_total = retail.total_revenue(sales).collect()[0][0]
    for rollup, column in [(retail.monthly_revenue, "monthly_revenue"), (retail.weekday_revenue, "revenue"),
                           (retail.hourly_revenue, "revenue")]:
        assert total(rollup(sales), column) == shop_total


def test_new_and_returning_add_up_to_delivery_orders(snap):
    dlv = snap.get("delivery_orders")
    out = delivery.new_vs_returning(dlv)
    assert total(out, "new_customers") + total(out, "returning_customers") == dlv.count()


def test_transition_matrix_agrees_with_downgrades(snap):
    history = snap.get("plan_history_distinct")
    moves = subscription.transition_matrix(history).where("from_plan_id = 2 AND to_plan_id = 1").collect()[0].moves
    assert moves == subscription.downgrades(history).collect()[0][0]


def test_results_do_not_depend_on_partitioning(spark, snap):
    again = Snapshot(spark, data_dir("sf0.01"))
    for name in ["food_orders", "order_lines", "purchase_log", "plan_history"]:
        again.put(name, snap.get(name).repartition(13))
    for name in ["restaurant_top_items_by_revenue", "loyalty_first_items", "subscription_days_to_annual_bins",
                 "delivery_new_vs_returning"]:
        a = sorted(ANALYSES[name](spark, "", snapshot=snap).collect())
        b = sorted(ANALYSES[name](spark, "", snapshot=again).collect())
        assert a == b, name


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Exact rational gross-up over the per-discount sums (a bounded set) runs in pandas.
PANDAS_ALLOWED = {"retail_discount_impact"}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_plans_stay_in_the_jvm_and_never_cross_join_facts(spark, snap, name):
    plan = ANALYSES[name](spark, "", snapshot=snap)._jdf.queryExecution().executedPlan().toString()
    if name not in PANDAS_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan


def test_only_needed_columns_are_read(spark, snap):
    shop = retail.hourly_revenue(snap.get("shop_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<qty:int,price:decimal(12,2),txn_date:timestamp_ntz>" in shop
    orders = restaurant.total_revenue(snap.get("current_orders"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,total_amount:decimal(12,2),order_status:string,updated_at:timestamp_ntz>" \
        in orders


@pytest.mark.parametrize("name", ["restaurant_lost_customers", "restaurant_payment_mix"])
def test_the_order_feed_is_scanned_once(spark, snap, name):
    result = ANALYSES[name](spark, "", snapshot=snap)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1, plan


def test_year_filters_reach_the_scan(spark, snap):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = subscription.annual_customers(snap.get("plan_history"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_date,2020-01-01)" in plan and "LessThan(start_date,2021-01-01)" in plan
