"""Exactly-once processing of newly arrived files.

Each job reads its landing folder with the file stream source and the table's declared
schema. The stream checkpoint records which files were taken in which micro-batch, so
a restarted job skips files it already committed. ``foreachBatch`` handlers write only
folders named by the batch id with overwrite, so a batch replayed after a stop
replaces its own partial output instead of adding to it.

``trigger(availableNow=True)`` processes what has arrived and stops: the same job
serves a scheduled batch run and a continuous one (with a processing-time trigger).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.sources.schemas import SCHEMAS
from tavola.sources.storage import stream_source_path

BatchHandler = Callable[[DataFrame, int], None]


def read_new_files(spark: SparkSession, source: str, table: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``table`` under ``source`` (a folder or one file).

    Files are found in sub-folders too, so a landing zone can be laid out by date.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(stream_source_path(source))


def read_all_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    """All rows of ``table`` that have arrived under ``source``, found as ``read_new_files`` finds them."""
    return spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(source)


def also_on_arrival(stream: DataFrame, other: DataFrame) -> DataFrame:
    """``stream`` with a micro-batch also when only ``other`` has new files; it adds no rows."""
    nothing = other.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema]).where(F.lit(False))
    return stream.union(nothing)


def run_batches(stream: DataFrame, checkpoint: str, handler: BatchHandler, name: str | None = None) -> None:
    """Run ``handler`` on every micro-batch of ``stream`` until the available input is done."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id:020d}"
