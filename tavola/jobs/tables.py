"""Table-writing jobs: current orders, validated lines, clean plan history, plan periods,
the monthly segment panel, trip facts and the purchase-log append.

Every job takes its source and output locations as arguments and works incrementally
through ``tavola.jobs.incremental``: run it again after new files land, or after a stop,
and each input file is applied exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.columns import parse_month_label
from tavola.jobs.incremental import also_on_arrival, batch_folder, read_all_files, read_new_files, run_batches
from tavola.plans.operations import daily_sales, trip_facts
from tavola.plans.subscription import with_next_plan
from tavola.sources import storage
from tavola.sources.schemas import FOOD_ORDERS, ORDER_LINES, PLAN_HISTORY, PLAN_NAMES, SCHEMAS
from tavola.sources.tables import Snapshot, current_orders

QUARANTINE_REASON = "reason"
UNKNOWN_ORDER = "unknown order"


def read_committed_batches(spark: SparkSession, table: str, schema, below: int | None = None) -> DataFrame:
    """Union of the committed ``batch=<n>`` folders of ``table`` (those before ``below``)."""
    paths = []
    for name in storage.list_children(spark, table):
        if not name.startswith("batch="):
            continue
        batch = int(name[len("batch="):])
        if (below is None or batch < below) and storage.exists(spark, f"{table.rstrip('/')}/{name}/_SUCCESS"):
            paths.append(f"{table.rstrip('/')}/{name}")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


@dataclass
class CurrentOrdersJob:
    """Upsert the order change feed into a current-orders table (latest updated_at wins).

    The table is split into ``buckets`` by order_id. Batch ``n`` merges its versions into the
    buckets they belong to and writes version ``n`` of those alone, so a batch costs what it
    touches. Latest-wins is idempotent and order-independent, so an older version that
    arrives after a newer one changes nothing, and a replayed batch rewrites the same rows.
    """

    source: str
    table: str
    checkpoint: str
    buckets: int = 32

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write the touched buckets; return their rows before and after the batch."""
        spark = batch.sparkSession
        touched = {row[0] for row in batch.select(storage.bucket_of("order_id", self.buckets)).distinct().collect()}
        before = storage.read_buckets(spark, self.table, FOOD_ORDERS, below=batch_id, only=touched)
        storage.write_buckets(current_orders(before.unionByName(batch)), self.table, batch_id, "order_id", self.buckets)
        return before, storage.read_buckets(spark, self.table, FOOD_ORDERS, below=batch_id + 1, only=touched)

    def run(self, spark: SparkSession) -> None:
        run_batches(read_new_files(spark, self.source, "food_orders"), self.checkpoint, self.merge)

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_buckets(spark, self.table, FOOD_ORDERS)


def classify_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Tag each order line with the first failed check, or NULL when it is valid.

    Checks, in order: the order_id appears in the order feed (any version), the
    menu_item_id is a product, and the quantity is present and not negative.
    """
    order_ids = orders.select("order_id").distinct().withColumn("_known_order", F.lit(True))
    product_ids = products.select(F.col("product_id").alias("menu_item_id")).distinct().withColumn(
        "_known_item", F.lit(True))
    tagged = lines.join(order_ids, "order_id", "left").join(product_ids, "menu_item_id", "left")
    reason = (F.when(F.col("_known_order").isNull(), F.lit(UNKNOWN_ORDER))
              .when(F.col("_known_item").isNull(), F.lit("unknown item"))
              .when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("bad quantity")))
    return tagged.withColumn(QUARANTINE_REASON, reason).select(*ORDER_LINES.fieldNames(), QUARANTINE_REASON)


@dataclass
class ValidatedLinesJob:
    """Split newly arrived order lines into a valid table and a quarantine with a reason.

    Lines of unknown orders wait in a versioned table beside the quarantine. Every batch
    checks them again, and new order files alone start a batch too, so a line that lands
    before its order becomes valid once the order is there.
    """

    source: str
    orders_source: str
    products_source: str
    valid_table: str
    quarantine_table: str
    checkpoint: str

    @property
    def waiting_table(self) -> str:
        return f"{self.quarantine_table.rstrip('/')}_waiting"

    def run(self, spark: SparkSession) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            waiting = storage.read_latest(session, self.waiting_table, ORDER_LINES, below=batch_id)
            orders = read_all_files(session, self.orders_source, "food_orders")
            products = session.read.schema(SCHEMAS["product_master"]).parquet(self.products_source)
            tagged = classify_lines(batch.unionByName(waiting), orders, products).persist()
            try:
                tagged.where(F.col(QUARANTINE_REASON).isNull()).drop(QUARANTINE_REASON).write.mode(
                    "overwrite").parquet(batch_folder(self.valid_table, batch_id))
                tagged.where(F.col(QUARANTINE_REASON) != UNKNOWN_ORDER).write.mode("overwrite").parquet(
                    batch_folder(self.quarantine_table, batch_id))
                storage.write_version(tagged.where(F.col(QUARANTINE_REASON) == UNKNOWN_ORDER).drop(QUARANTINE_REASON),
                                      self.waiting_table, batch_id)
            finally:
                tagged.unpersist()

        lines = read_new_files(spark, self.source, "order_lines")
        run_batches(also_on_arrival(lines, read_new_files(spark, self.orders_source, "food_orders")), self.checkpoint, handle)

    def read_valid(self, spark: SparkSession) -> DataFrame:
        return read_committed_batches(spark, self.valid_table, ORDER_LINES)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*ORDER_LINES.fields, T.StructField(QUARANTINE_REASON, T.StringType())])
        waiting = storage.read_latest(spark, self.waiting_table, ORDER_LINES)
        return read_committed_batches(spark, self.quarantine_table, schema).unionByName(
            waiting.withColumn(QUARANTINE_REASON, F.lit(UNKNOWN_ORDER)))


def plan_code_check() -> Column:
    """True when plan_id and plan_name agree with the plan list."""
    ok = F.lit(False)
    for code, name in PLAN_NAMES.items():
        ok = ok | ((F.col("plan_id") == code) & (F.col("plan_name") == name))
    return F.coalesce(ok, F.lit(False))


@dataclass
class CleanPlanHistoryJob:
    """Append new plan-history rows to a clean table once each, quarantining unknown plan codes.

    Exact repeats are dropped within a batch and against every earlier batch (an anti join
    on the row key), so a row seen twice, in one file or across files, is kept once.
    """

    source: str
    clean_table: str
    quarantine_table: str
    checkpoint: str

    KEY = ["customer_id", "plan_id", "start_date"]

    def run(self, spark: SparkSession) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            fresh = batch.dropDuplicates(self.KEY)
            earlier = read_committed_batches(session, self.clean_table, PLAN_HISTORY, below=batch_id)
            fresh = fresh.join(earlier.select(*self.KEY), self.KEY, "left_anti")
            checked = fresh.withColumn("_ok", plan_code_check()).persist()
            try:
                checked.where("_ok").drop("_ok").write.mode("overwrite").parquet(
                    batch_folder(self.clean_table, batch_id))
                checked.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(
                    batch_folder(self.quarantine_table, batch_id))
            finally:
                checked.unpersist()

        run_batches(read_new_files(spark, self.source, "plan_history"), self.checkpoint, handle)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_committed_batches(spark, self.clean_table, PLAN_HISTORY)


def plan_periods(history: DataFrame) -> DataFrame:
    """Each distinct history row with its end date and next plan (the customer's next row)."""
    rows = with_next_plan(history.dropDuplicates(["customer_id", "plan_id", "start_date"]))
    return rows.select("customer_id", "plan_id", "plan_name", "start_date",
                       F.col("next_start_date").alias("end_date"), "next_plan_id")


def write_plan_periods(spark: SparkSession, history_source: str, table: str) -> DataFrame:
    """Write the plan-periods table from the plan history under ``history_source``."""
    history = spark.read.schema(PLAN_HISTORY).parquet(history_source)
    plan_periods(history).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def parse_panel(metrics: DataFrame) -> DataFrame:
    """Panel rows with ``month_start`` parsed from the label; NULL when it does not parse."""
    return metrics.withColumn("month_start", parse_month_label("month_year"))


PANEL_COLUMNS = ["segment_id", "month_start", "interest_score", "composition", "ranking", "num_customers"]


@dataclass
class MonthlyPanelJob:
    """Land vendor panel files as a monthly panel keyed by month start; quarantine bad labels."""

    source: str
    panel_table: str
    quarantine_table: str
    checkpoint: str

    def run(self, spark: SparkSession) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            parsed = parse_panel(batch).persist()
            try:
                parsed.where(F.col("month_start").isNotNull()).select(*PANEL_COLUMNS).write.mode(
                    "overwrite").parquet(batch_folder(self.panel_table, batch_id))
                parsed.where(F.col("month_start").isNull()).drop("month_start").write.mode("overwrite").parquet(
                    batch_folder(self.quarantine_table, batch_id))
            finally:
                parsed.unpersist()

        run_batches(read_new_files(spark, self.source, "segment_metrics"), self.checkpoint, handle)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([SCHEMAS["segment_metrics"][c] if c != "month_start"
                               else T.StructField("month_start", T.DateType()) for c in PANEL_COLUMNS])
        return read_committed_batches(spark, self.panel_table, schema)


@dataclass
class PurchaseAppendJob:
    """Append newly arrived purchase-log files to the loyalty purchase table exactly once.

    The Parquet file sink records each committed micro-batch in the table's own
    ``_spark_metadata`` log and the checkpoint records the files taken, so a restart
    neither skips nor repeats a file. Identical rows are separate purchases and are kept.
    """

    source: str
    table: str
    checkpoint: str

    def run(self, spark: SparkSession) -> None:
        stream = read_new_files(spark, self.source, "purchase_log")
        query = (stream.writeStream.format("parquet").option("checkpointLocation", self.checkpoint)
                 .option("path", self.table).outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMAS["purchase_log"]).parquet(self.table)


def write_trip_facts(spark: SparkSession, orders_source: str, trips_source: str, table: str) -> DataFrame:
    """Write one enriched row per courier trip (status, minutes, lateness) to ``table``."""
    orders = current_orders(spark.read.schema(FOOD_ORDERS).parquet(orders_source))
    trips = spark.read.schema(SCHEMAS["courier_trips"]).parquet(trips_source)
    trip_facts(orders, trips).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def write_daily_sales(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Build the sales table anew from the tables under ``data_dir`` and return it.

    Each run writes a new version, which replaces the one before as a whole once it is complete. A rerun
    or a late order version therefore changes figures and never adds to them.
    """
    snapshot = Snapshot(spark, data_dir)
    sales = daily_sales(*[snapshot[name] for name in ("current_orders", "order_lines", "shop_lines", "product_master")])
    newest = storage.latest_version(spark, table)
    storage.write_version(sales, table, 0 if newest is None else newest + 1)
    return storage.read_latest(spark, table, sales.schema)
