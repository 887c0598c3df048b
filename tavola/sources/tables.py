"""Reading one snapshot of the business tables.

A ``Snapshot`` reads each table under a base folder once, with its declared schema, and
derives the shared views the analyses start from (current orders, distinct plan
history). Everything stays lazy: no action runs until a caller asks for rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import normalized_status
from tavola.operators.latest import latest_per_key
from tavola.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: a Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def current_orders(feed: DataFrame) -> DataFrame:
    """Fold the order change feed into one current row per order_id.

    The current row is the version with the latest ``updated_at``; its status is trimmed
    and lower-cased so 'Completed' and ' completed' compare equal.
    """
    latest = latest_per_key(feed, "order_id", "updated_at")
    return latest.withColumn("order_status", normalized_status("order_status"))


def distinct_history(history: DataFrame) -> DataFrame:
    """Plan history with exact repeats counted once.

    Rows equal in (customer_id, plan_id, start_date) are copies, so a distinct on those
    keys is the distinct of whole rows and shuffles less.
    """
    return history.dropDuplicates(["customer_id", "plan_id", "start_date"])


class Snapshot:
    """One consistent set of inputs for the analyses.

    ``get(name)`` returns a raw table (``food_orders``, ``order_lines``, ...) or a derived
    view: ``current_orders``, ``delivery_orders`` (current orders of the delivery channel)
    and ``plan_history_distinct``. Views can be replaced with materialised tables via
    ``put``, so a run over many analyses computes shared work once.
    """

    DERIVED: dict[str, Callable[[Snapshot], DataFrame]] = {
        "current_orders": lambda s: current_orders(s.get("food_orders")),
        "delivery_orders": lambda s: s.get("current_orders").where(F.col("channel") == "delivery"),
        "plan_history_distinct": lambda s: distinct_history(s.get("plan_history")),
    }

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in self.DERIVED:
                self._frames[name] = self.DERIVED[name](self)
            else:
                self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def put(self, name: str, frame: DataFrame) -> None:
        self._frames[name] = frame

    def __getitem__(self, name: str) -> DataFrame:
        return self.get(name)
