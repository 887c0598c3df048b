"""Reading input tables and keeping intermediate ones in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialized(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back.

    Later steps then start from files that survive the loss of any executor.
    """
    path = work_path(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def id_fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
