"""Approximate KPIs stay within their error bounds; the churn model beats chance on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tavola.functions.columns import month_label
from tavola.models import churn
from tavola.plans import operations
from tavola.plans.delivery import completed_trips, trip_minutes
from tavola.plans.restaurant import completed
from tavola.sources.tables import Snapshot
from tests.conftest import data_dir


def test_monthly_active_customers_within_five_percent(spark):
    snap = Snapshot(spark, data_dir("sf0.01"))
    approx = {r.year_month: r.approx_customers
              for r in operations.approx_monthly_active_customers(snap.get("current_orders")).collect()}
    exact = {r.ym: r.n for r in completed(snap.get("current_orders")).groupBy(
        month_label("order_datetime").alias("ym")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_minute_percentiles_have_ranks_within_one_percent(spark):
    snap = Snapshot(spark, data_dir("sf0.01"))
    row = operations.approx_delivery_minutes_percentiles(snap.get("current_orders"), snap.get("courier_trips")).collect()[0]
    values = sorted(r.m for r in completed_trips(snap.get("current_orders"), snap.get("courier_trips"))
                    .select(trip_minutes().alias("m")).where("m IS NOT NULL").collect())
    n = len(values)
    for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, f"{got} is not one of the values"
        assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_churn_model_beats_chance_on_held_out_customers(spark):
    history = Snapshot(spark, data_dir("sf0.01")).get("plan_history_distinct")
    assert churn.held_out_auc(history) > 0.6


def test_churn_scores_every_active_subscriber_once(spark):
    history = Snapshot(spark, data_dir("sf0.01")).get("plan_history_distinct")
    scored = churn.churn_propensity(history)
    rows = scored.collect()
    latest = {}
    for r in history.collect():
        latest[r.customer_id] = max(latest.get(r.customer_id, (r.start_date, -1)), (r.start_date, r.plan_id))
    active = {customer for customer, (_, plan) in latest.items() if plan != churn.CHURN_PLAN}
    assert sorted(r.customer_id for r in rows) == sorted(active)
    assert all(0.0 <= r.churn_probability <= 1.0 and r.current_plan != churn.CHURN_PLAN for r in rows)
