"""Entry points that run a job over the tables under ``data_dir`` and return its output.

Each run writes under a fresh folder below the session's shared checkpoint folder
(``spark.checkpoint.dir``), so outputs and stream checkpoints live where every
executor can reach them, then reads the written table back.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.jobs import tables as jobs
from tavola.models.churn import churn_propensity
from tavola.plans import delivery
from tavola.plans.report import ANALYSES
from tavola.session import work_path
from tavola.sources.schemas import SCHEMAS
from tavola.sources.tables import Snapshot, current_orders, table_path
from tavola.streaming.revenue import LateDeliveryAlertStream, MonthlyOrderRevenueStream, ShopHourlyRevenueStream


# Lines of orders in each bucket of the tables that a report run shares.
LINES_PER_BUCKET = 250_000


def _folder(spark: SparkSession, job: str) -> str:
    return work_path(spark, job)


def food_orders_current_state_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change feed into the current-orders table and return it."""
    root = _folder(spark, "current_orders")
    job = jobs.CurrentOrdersJob(table_path(data_dir, "food_orders"), f"{root}/table", f"{root}/checkpoint")
    job.run(spark)
    return job.read(spark)


def order_lines_validated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines against the order feed and product list; return the valid lines."""
    root = _folder(spark, "validated_lines")
    job = jobs.ValidatedLinesJob(
        table_path(data_dir, "order_lines"), table_path(data_dir, "food_orders"),
        table_path(data_dir, "product_master"), f"{root}/valid", f"{root}/quarantine", f"{root}/checkpoint")
    job.run(spark)
    return job.read_valid(spark)


def plan_history_clean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicate the plan history and check plan codes; return the clean history."""
    root = _folder(spark, "plan_history_clean")
    job = jobs.CleanPlanHistoryJob(table_path(data_dir, "plan_history"), f"{root}/clean", f"{root}/quarantine",
                                   f"{root}/checkpoint")
    job.run(spark)
    return job.read(spark)


def plan_periods_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write subscription periods (start, end, next plan) and return them."""
    return jobs.write_plan_periods(spark, table_path(data_dir, "plan_history"), _folder(spark, "plan_periods"))


def segment_metrics_monthly_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the segment panel keyed by month start; return the rows whose label parsed."""
    root = _folder(spark, "segment_panel")
    job = jobs.MonthlyPanelJob(table_path(data_dir, "segment_metrics"), f"{root}/panel", f"{root}/quarantine",
                               f"{root}/checkpoint")
    job.run(spark)
    return job.read(spark)


def purchase_log_append_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the purchase log to the loyalty purchase table exactly once; return the table."""
    root = _folder(spark, "purchases")
    job = jobs.PurchaseAppendJob(table_path(data_dir, "purchase_log"), f"{root}/table", f"{root}/checkpoint")
    job.run(spark)
    return job.read(spark)


def courier_trip_facts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one enriched row per courier trip and return the table."""
    return jobs.write_trip_facts(spark, table_path(data_dir, "food_orders"), table_path(data_dir, "courier_trips"),
                                 _folder(spark, "trip_facts"))


def stream_monthly_order_revenue_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into monthly completed revenue and return the final totals."""
    root = _folder(spark, "stream_monthly_revenue")
    stream = MonthlyOrderRevenueStream(table_path(data_dir, "food_orders"), f"{root}/table", f"{root}/checkpoint")
    stream.run(spark)
    return stream.read(spark)


def stream_shop_hourly_revenue_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream shop lines into hourly revenue windows and return the final totals."""
    root = _folder(spark, "stream_hourly_revenue")
    stream = ShopHourlyRevenueStream(table_path(data_dir, "shop_lines"), f"{root}/table", f"{root}/checkpoint")
    stream.run(spark)
    return stream.read(spark)


def stream_late_delivery_alerts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream courier trips and return every late-delivery alert emitted."""
    root = _folder(spark, "stream_late_alerts")
    stream = LateDeliveryAlertStream(table_path(data_dir, "courier_trips"), table_path(data_dir, "food_orders"),
                                     f"{root}/table", f"{root}/checkpoint")
    stream.run(spark)
    return stream.read(spark)


def sales_daily_table_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sales table of restaurant and shop and return it."""
    return jobs.write_daily_sales(spark, data_dir, f"{_folder(spark, 'sales_daily')}/table")


def churn_propensity_at(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Score subscribers active at ``as_of`` (the last history date by default) for churn."""
    return churn_propensity(Snapshot(spark, data_dir).get("plan_history_distinct"), as_of)


def share_by_order(snapshot: Snapshot, folder: str) -> list[str]:
    """Write current orders, lines and trips once in equal buckets of order_id; return the tables' names.

    Analyses of ``snapshot`` then join them bucket by bucket, without a shuffle. The files stay under ``folder``.
    """
    buckets = 1 + snapshot["order_lines"].count() // LINES_PER_BUCKET
    dealt = {name: snapshot[name].repartition(buckets, "order_id") for name in ("food_orders", "order_lines", "courier_trips")}
    dealt["current_orders"] = current_orders(dealt.pop("food_orders"))
    run, names = uuid.uuid4().hex, []
    for name, rows in dealt.items():
        names.append(f"shared_{name}_{run}")
        rows.write.mode("overwrite").bucketBy(buckets, "order_id").option("path", f"{folder}/{name}").saveAsTable(names[-1])
        snapshot.put(name, snapshot.spark.table(names[-1]))
    return names


def analytics_report_run_at(spark: SparkSession, data_dir: str, output: str | None = None,
                            concurrency: int = 4, as_of: dt.date | str | None = None) -> DataFrame:
    """Run every domain analysis on one snapshot and write each result set under ``output``.

    Current orders, lines and trips, shared by most analyses, are written once first and read
    back, so a run merges the order feed and deals rows out by order a single time.
    Analyses are independent Spark jobs; ``concurrency`` of them are submitted at a time
    so small jobs overlap on the cluster. The ingredient-cost ranking covers the month of
    ``as_of`` (today by default). Returns one row per analysis: name, rows written and the path.
    """
    output = output or _folder(spark, "report")
    snapshot = Snapshot(spark, data_dir)
    shared = share_by_order(snapshot, f"{output}/_shared")
    snapshot.put("delivery_orders", snapshot.get("current_orders").where(F.col("channel") == "delivery"))
    for name in [*SCHEMAS, "plan_history_distinct"]:
        snapshot.get(name)

    analyses = ANALYSES | {
        "delivery_top_ingredient_costs": functools.partial(delivery.top_ingredient_costs_at, as_of=as_of)}

    def write(item: tuple[str, object]) -> tuple[str, str]:
        name, run = item
        path = f"{output}/{name}"
        run(spark, data_dir, snapshot=snapshot).write.mode("overwrite").parquet(path)
        return name, path

    try:
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            written = list(pool.map(write, analyses.items()))
    finally:
        for name in shared:
            spark.sql(f"DROP TABLE {name}")
    manifest = spark.createDataFrame(written, "analysis string, path string")
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("analysis"), "rows") for name, path in written]
    total = counts[0]
    for frame in counts[1:]:
        total = total.unionByName(frame)
    return manifest.join(total, "analysis", "inner").select("analysis", "rows", "path").orderBy("analysis")
