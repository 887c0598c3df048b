"""Structured Streaming jobs over the order feed, shop lines and courier trips.

Each job takes its source, output and checkpoint locations. Run with the default
``trigger(availableNow=True)`` it processes what has arrived and stops; pass a
processing-time trigger to keep it running. Restarting from the same checkpoint never
counts a row twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.columns import month_label, status_is, whole_minutes
from tavola.jobs.incremental import batch_folder, read_new_files
from tavola.jobs.tables import CurrentOrdersJob, read_committed_batches
from tavola.operators.latest import latest_per_key
from tavola.sources import storage
from tavola.sources.schemas import COURIER_TRIPS, FOOD_ORDERS

# Running monthly totals; amounts_count counts completed orders with an amount, so a month
# whose amounts are all NULL reads NULL, as a plain sum would.
MONTHLY_STATE = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("monthly_revenue", T.DecimalType(38, 2)),
    T.StructField("orders_count", T.LongType()),
    T.StructField("amounts_count", T.LongType()),
])
HOURLY_RESULT = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("lines", T.LongType()),
])

# What late-delivery alerts keep of orders and of trips.
PROMISES = T.StructType([FOOD_ORDERS[name] for name in ("order_id", "promised_delivery_datetime", "updated_at")])
JUDGED_TRIPS = T.StructType([*[COURIER_TRIPS[name] for name in ("trip_id", "order_id", "runner_id", "dropoff_time")],
                             T.StructField("alerted", T.BooleanType())])
ALERTS = "trip_id long, order_id long, runner_id long, minutes_late long"


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def merge_months(previous: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly totals once orders changed from ``before`` to ``after``; months left empty drop out.

    Every completed order is taken out as it was and added as it is; unchanged ones cancel out.
    """
    def part(orders: DataFrame, sign: int) -> DataFrame:
        amount = F.col("total_amount")
        return orders.where(status_is("completed")).select(
            month_label("order_datetime").alias("year_month"), (amount * F.lit(sign)).alias("monthly_revenue"),
            F.lit(sign).alias("orders_count"), F.when(amount.isNotNull(), sign).otherwise(0).alias("amounts_count"))

    rows = previous.unionByName(part(before, -1)).unionByName(part(after, 1))
    totals = [F.coalesce(F.sum(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in MONTHLY_STATE[1:]]
    return rows.groupBy("year_month").agg(*totals).where("orders_count > 0")


@dataclass
class MonthlyOrderRevenueStream:
    """Completed revenue and orders per month, maintained from the order change feed.

    The current row of each order is kept in a bucketed table. Each micro-batch merges into
    the buckets it touches, and the difference between their rows before and after moves the
    totals, so a late version moves its order between states and months and an older
    version changes nothing. Totals are a small versioned table (one row per month): batch n
    reads what earlier batches wrote and writes version n, so a batch replayed after a stop
    rewrites the same version and nothing counts twice. No clock is involved.
    """

    source: str
    table: str
    checkpoint: str
    trigger: dict | None = field(default=None)

    def run(self, spark: SparkSession) -> None:
        orders = CurrentOrdersJob(self.source, f"{self.table.rstrip('/')}/orders", self.checkpoint)

        def handle(batch: DataFrame, batch_id: int) -> None:
            before, after = orders.merge(batch, batch_id)
            previous = storage.read_latest(batch.sparkSession, self.table, MONTHLY_STATE, below=batch_id)
            storage.write_version(merge_months(previous, before, after), self.table, batch_id)

        writer = read_new_files(spark, self.source, "food_orders").writeStream.foreachBatch(handle)
        _start(writer, self.checkpoint, self.trigger).awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        totals = storage.read_latest(spark, self.table, MONTHLY_STATE)
        revenue = F.when(F.col("amounts_count") > 0, F.col("monthly_revenue"))
        return totals.select("year_month", revenue.alias("monthly_revenue"), "orders_count").orderBy("year_month")


def merge_windows(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Replace the rows of the windows updated in this batch."""
    kept = previous.join(updated.select("window_start"), "window_start", "left_anti")
    return kept.unionByName(updated.select(*HOURLY_RESULT.fieldNames()))


@dataclass
class ShopHourlyRevenueStream:
    """Shop revenue and line count per clock hour, from the sale-line stream.

    A streaming aggregation over one-hour tumbling windows keeps one running total per
    hour in the state store; there is no watermark, so lines arriving late for an old hour
    still count (state is bounded by the number of hours, not by lines). Update mode
    emits only the hours a batch touched, and they replace their rows in a versioned
    result table.
    """

    source: str
    table: str
    checkpoint: str
    trigger: dict | None = field(default=None)

    def run(self, spark: SparkSession) -> None:
        lines = read_new_files(spark, self.source, "shop_lines")
        hourly = lines.groupBy(F.window("txn_date", "1 hour").alias("w")).agg(
            F.sum(F.col("qty") * F.col("price")).cast(T.DecimalType(38, 2)).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        ).select(F.col("w.start").alias("window_start"), "revenue", "lines")

        def handle(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            previous = storage.read_latest(session, self.table, HOURLY_RESULT, below=batch_id)
            storage.write_version(merge_windows(previous, batch), self.table, batch_id)

        writer = hourly.writeStream.outputMode("update").foreachBatch(handle)
        _start(writer, self.checkpoint, self.trigger).awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        return storage.read_latest(spark, self.table, HOURLY_RESULT).orderBy("window_start")


@dataclass
class LateDeliveryAlertStream:
    """Emit each courier trip that drops off after its order's promised time, once.

    The promised time is that of the order's latest version. It can arrive after the trip or
    change later, so trips and promises are kept in tables bucketed by order: a batch of trips,
    order versions or both judges anew the trips in the buckets it touches, and reads no
    others. An alert is final, even if a later version promises more time. Each batch
    writes its alerts and buckets under its own number and a replay rewrites them alike, so
    the output is exactly-once across restarts.
    """

    trips_source: str
    orders_source: str
    table: str
    checkpoint: str
    trigger: dict | None = field(default=None)
    buckets: int = 32

    def _promises(self, orders: DataFrame, batch_id: int, touched: set[int]) -> None:
        """Merge new order versions into the buckets they belong to."""
        table = f"{self.table.rstrip('/')}_promises"
        known = storage.read_buckets(orders.sparkSession, table, PROMISES, below=batch_id, only=touched)
        latest = latest_per_key(known.unionByName(orders.select(PROMISES.fieldNames())), "order_id", "updated_at")
        storage.write_buckets(latest, table, batch_id, "order_id", self.buckets)

    def _judge(self, batch: DataFrame, batch_id: int) -> None:
        session, root = batch.sparkSession, self.table.rstrip("/")
        versions = F.col("trip_id").isNull()
        touched = {row["bucket"]: row["versions"] for row in batch.groupBy(storage.bucket_of("order_id", self.buckets).alias("bucket")).agg(
            F.count(F.when(versions, 1)).alias("versions")).collect()}
        with_versions = {bucket for bucket, count in touched.items() if count}
        if with_versions:
            self._promises(batch.where(versions), batch_id, with_versions)
        promises = storage.read_buckets(session, f"{root}_promises", PROMISES, below=batch_id + 1, only=touched)
        arrived = batch.where(~versions & F.col("dropoff_time").isNotNull()).withColumn("alerted", F.lit(False))
        trips = storage.read_buckets(session, f"{root}_trips", JUDGED_TRIPS, below=batch_id, only=touched).unionByName(
            arrived.select(JUDGED_TRIPS.fieldNames()))
        late = ~F.col("alerted") & F.coalesce(F.col("dropoff_time") > F.col("promised_delivery_datetime"), F.lit(False))
        judged = trips.join(promises.drop("updated_at"), "order_id", "left").withColumn("late", late).persist()
        try:
            judged.where("late").select("trip_id", "order_id", "runner_id",
                                        whole_minutes("promised_delivery_datetime", "dropoff_time").alias("minutes_late")
                                        ).write.mode("overwrite").parquet(batch_folder(self.table, batch_id))
            storage.write_buckets(judged.withColumn("alerted", F.col("alerted") | F.col("late")).select(JUDGED_TRIPS.fieldNames()),
                                  f"{root}_trips", batch_id, "order_id", self.buckets)
        finally:
            judged.unpersist()

    def run(self, spark: SparkSession) -> None:
        trips = read_new_files(spark, self.trips_source, "courier_trips")
        versions = read_new_files(spark, self.orders_source, "food_orders").select(PROMISES.fieldNames())
        arrivals = trips.unionByName(versions, allowMissingColumns=True)
        _start(arrivals.writeStream.foreachBatch(self._judge), self.checkpoint, self.trigger).awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        return read_committed_batches(spark, self.table, ALERTS)
