"""Table-writing jobs apply each landed file exactly once, including after a restart.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from tavola.jobs import runs
from tavola.jobs import tables as jobs
from tavola.sources.tables import Snapshot
from tests.conftest import data_dir, write_table

T0 = dt.datetime(2021, 3, 1, 12, 0)


def version(order_id, status, updated_days, amount="10.00"):
    return {"order_id": order_id, "customer_id": 1, "channel": "delivery", "order_datetime": T0,
            "total_amount": D(amount), "order_status": status, "updated_at": T0 + dt.timedelta(days=updated_days)}


def test_current_orders_upsert_is_idempotent_and_order_independent(spark, scratch):
    landing = os.path.join(scratch, "landing")
    write_table(spark, landing, "food_orders", [version(1, "pending", 0), version(2, "Completed", 1)], "part-1")
    job = jobs.CurrentOrdersJob(landing, os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"))
    job.run(spark)
    first = {r.order_id: r.order_status for r in job.read(spark).collect()}
    assert first == {1: "pending", 2: "completed"}

    # A newer version of order 1 and an older one of order 2 arrive late.
    write_table(spark, landing, "food_orders", [version(1, " completed", 5), version(2, "cancelled", 0)], "part-2")
    job.run(spark)
    job.run(spark)  # nothing new: no change
    rows = job.read(spark).collect()
    assert sorted((r.order_id, r.order_status) for r in rows) == [(1, "completed"), (2, "completed")]
    assert len(rows) == 2


def test_validated_lines_quarantine_with_first_failed_reason(spark, scratch):
    src = os.path.join(scratch, "src")
    orders = write_table(spark, src, "food_orders", [version(1, "completed", 0)])
    products = write_table(spark, src, "product_master", [
        {"product_id": 9, "product_name": "p", "category_name": "c", "kind": "menu", "list_price": D("1.00")}])
    landing = os.path.join(scratch, "lines")
    lines = [
        {"line_id": 1, "order_id": 1, "menu_item_id": 9, "quantity": 2, "item_price": D("1.00")},
        {"line_id": 2, "order_id": 99, "menu_item_id": 77, "quantity": -1, "item_price": D("1.00")},
        {"line_id": 3, "order_id": 1, "menu_item_id": 77, "quantity": None, "item_price": D("1.00")},
        {"line_id": 4, "order_id": 1, "menu_item_id": 9, "quantity": None, "item_price": D("1.00")},
        {"line_id": 5, "order_id": 1, "menu_item_id": 9, "quantity": 0, "item_price": D("1.00")},
    ]
    write_table(spark, landing, "order_lines", lines, "part-1")
    job = jobs.ValidatedLinesJob(landing, orders, products, os.path.join(scratch, "valid"),
                                 os.path.join(scratch, "quarantine"), os.path.join(scratch, "ckpt"))
    job.run(spark)
    job.run(spark)
    assert sorted(r.line_id for r in job.read_valid(spark).collect()) == [1, 5]
    reasons = {r.line_id: r.reason for r in job.read_quarantine(spark).collect()}
    assert reasons == {2: "unknown order", 3: "unknown item", 4: "bad quantity"}


def test_lines_become_valid_when_their_order_arrives_later(spark, scratch):
    src, landing = os.path.join(scratch, "src"), os.path.join(scratch, "orders")
    write_table(spark, landing, "food_orders", [version(1, "completed", 0)], "part-1")
    products = write_table(spark, src, "product_master", [
        {"product_id": 9, "product_name": "p", "category_name": "c", "kind": "menu", "list_price": D("1.00")}])
    lines = write_table(spark, src, "order_lines", [
        {"line_id": i, "order_id": i, "menu_item_id": 9, "quantity": 1, "item_price": D("1.00")} for i in (1, 2, 3)])
    job = jobs.ValidatedLinesJob(lines, landing, products, os.path.join(scratch, "valid"),
                                 os.path.join(scratch, "quarantine"), os.path.join(scratch, "ckpt"))
    job.run(spark)
    assert [r.line_id for r in job.read_valid(spark).collect()] == [1]
    write_table(spark, landing, "food_orders", [version(2, "pending", 0)], "part-2")
    job.run(spark)
    job.run(spark)
    assert sorted(r.line_id for r in job.read_valid(spark).collect()) == [1, 2]
    assert [(r.line_id, r.reason) for r in job.read_quarantine(spark).collect()] == [(3, "unknown order")]


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    write_table(spark, landing, "food_orders", [version(i, "pending", 0) for i in range(200)], "part-1")
    job = jobs.CurrentOrdersJob(landing, table, os.path.join(scratch, "ckpt"), buckets=8)
    job.run(spark)
    write_table(spark, landing, "food_orders", [version(7, "completed", 1)], "part-2")
    job.run(spark)
    written = [sum(name.startswith("bucket=") for name in os.listdir(os.path.join(table, v))) for v in sorted(os.listdir(table))]
    assert written == [8, 1]
    assert job.read(spark).count() == 200
    # The same batch once more, as after a stop before its commit, changes nothing.
    job.merge(spark.read.parquet(os.path.join(landing, "part-2")), 1)
    assert job.read(spark).where("order_status = 'completed'").count() == 1
    assert job.read(spark).count() == 200


def test_clean_history_drops_repeats_across_files_and_quarantines_codes(spark, scratch):
    landing = os.path.join(scratch, "plans")
    d = dt.date(2020, 1, 1)
    rows = [{"customer_id": 1, "plan_id": 0, "plan_name": "trial", "start_date": d},
            {"customer_id": 1, "plan_id": 0, "plan_name": "trial", "start_date": d},
            {"customer_id": 1, "plan_id": 7, "plan_name": "gold", "start_date": d}]
    write_table(spark, landing, "plan_history", rows, "part-1")
    job = jobs.CleanPlanHistoryJob(landing, os.path.join(scratch, "clean"), os.path.join(scratch, "q"),
                                   os.path.join(scratch, "ckpt"))
    job.run(spark)
    write_table(spark, landing, "plan_history", rows[:1] + [
        {"customer_id": 1, "plan_id": 1, "plan_name": "basic monthly", "start_date": d}], "part-2")
    job.run(spark)
    assert sorted((r.plan_id, r.plan_name) for r in job.read(spark).collect()) == [(0, "trial"), (1, "basic monthly")]


def test_purchase_append_keeps_identical_rows_and_skips_processed_files(spark, scratch):
    landing = os.path.join(scratch, "log")
    row = {"customer_id": 1, "order_date": dt.date(2021, 1, 1), "product_id": 3}
    write_table(spark, landing, "purchase_log", [row, row], "part-1")
    job = jobs.PurchaseAppendJob(landing, os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"))
    job.run(spark)
    write_table(spark, landing, "purchase_log", [row], "part-2")
    job.run(spark)
    job.run(spark)
    assert job.read(spark).count() == 3


def test_monthly_panel_quarantines_unparseable_labels(spark, scratch):
    landing = os.path.join(scratch, "panel")
    base = {"segment_id": 1, "interest_score": D("1.00"), "composition": D("1.00"), "ranking": 1, "num_customers": 5}
    write_table(spark, landing, "segment_metrics", [base | {"month_year": "July 2020"}, base | {"month_year": None},
                                                    base | {"month_year": "2020-07"}], "part-1")
    job = jobs.MonthlyPanelJob(landing, os.path.join(scratch, "p"), os.path.join(scratch, "q"),
                               os.path.join(scratch, "ckpt"))
    job.run(spark)
    rows = job.read(spark).collect()
    assert [(r.segment_id, r.month_start) for r in rows] == [(1, dt.date(2020, 7, 1))]
    quarantined = jobs.read_committed_batches(spark, os.path.join(scratch, "q"),
                                              spark.read.parquet(os.path.join(scratch, "q")).drop("batch").schema)
    assert quarantined.count() == 2


def test_plan_periods_end_at_next_start(spark, scratch):
    src = os.path.join(scratch, "src")
    d = dt.date(2020, 1, 1)
    path = write_table(spark, src, "plan_history", [
        {"customer_id": 1, "plan_id": 0, "plan_name": "trial", "start_date": d},
        {"customer_id": 1, "plan_id": 1, "plan_name": "basic monthly", "start_date": d + dt.timedelta(days=7)},
        {"customer_id": 1, "plan_id": 1, "plan_name": "basic monthly", "start_date": d + dt.timedelta(days=7)},
    ])
    out = jobs.write_plan_periods(spark, path, os.path.join(scratch, "periods"))
    rows = sorted(out.collect(), key=lambda r: r.start_date)
    assert [(r.plan_id, r.end_date, r.next_plan_id) for r in rows] == [(0, d + dt.timedelta(days=7), 1),
                                                                       (1, None, None)]
    assert out.where(F.col("customer_id") == 1).count() == 2


def test_report_ranks_ingredient_costs_for_the_given_month(spark):
    report = runs.analytics_report_run_at(spark, data_dir("sf0.001"), as_of="2021-06-15")
    assert report.where("analysis = 'delivery_top_ingredient_costs'").first()["rows"] == 5


def test_report_tables_join_by_order_without_a_shuffle(spark, scratch):
    snapshot = Snapshot(spark, data_dir("sf0.001"))
    before = snapshot["order_lines"].join(snapshot["current_orders"], "order_id").count()
    names = runs.share_by_order(snapshot, f"{scratch}/shared")
    for table in ("order_lines", "courier_trips"):
        joined = snapshot[table].join(snapshot["current_orders"].hint("merge"), "order_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert snapshot["order_lines"].join(snapshot["current_orders"], "order_id").count() == before
    for name in names:
        spark.sql(f"DROP TABLE {name}")
