"""Job and stream entry points end with the same rows as their DuckDB reference statements."""

from __future__ import annotations

from pathlib import Path

import pytest

from tavola.jobs import runs
from tests.compare import canonical, duckdb_rows
from tests.conftest import data_dir

ROOT = Path(__file__).resolve().parents[1] / "tavola"
JOBS = {
    "food_orders_current_state": runs.food_orders_current_state_at,
    "order_lines_validated": runs.order_lines_validated_at,
    "plan_history_clean": runs.plan_history_clean_at,
    "plan_periods": runs.plan_periods_at,
    "segment_metrics_monthly": runs.segment_metrics_monthly_at,
    "purchase_log_append": runs.purchase_log_append_at,
    "sales_daily_table": runs.sales_daily_table_at,
    "courier_trip_facts": runs.courier_trip_facts_at,
    "stream_monthly_order_revenue": runs.stream_monthly_order_revenue_at,
    "stream_shop_hourly_revenue": runs.stream_shop_hourly_revenue_at,
    "stream_late_delivery_alerts": runs.stream_late_delivery_alerts_at,
}
SQL = {p.stem: p for p in [*ROOT.glob("jobs/*.sql"), *ROOT.glob("streaming/*.sql")]}


def test_every_job_has_a_statement():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    where = data_dir(folder)
    frame = JOBS[name](spark, where)
    got = frame.collect()
    columns, expected = duckdb_rows(where, SQL[name].read_text())
    assert frame.columns == columns
    assert canonical(got) == canonical(expected)
