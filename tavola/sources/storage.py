"""Versioned table folders and file listing through Hadoop's file system API.

Jobs that rewrite a table (a merged state, a small result) never overwrite the folder
they read from. They write ``<table>/v=<n>`` for the micro-batch ``n`` that produced
it; Spark's ``_SUCCESS`` marker commits a version, and readers take the newest
committed one. A replayed batch rewrites the same version from the same inputs, so a
restart after a stop is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI; without a scheme it lies in the cluster's default file system."""
    fs, hpath = _fs(spark, path)
    uri = fs.makeQualified(hpath).toString()
    return uri if "://" in uri else uri.replace(":/", ":///", 1)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{version:020d}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose write finished (they hold Spark's ``_SUCCESS`` marker)."""
    out = []
    for name in list_children(spark, table):
        if name.startswith(VERSION_PREFIX) and exists(spark, f"{table.rstrip('/')}/{name}/_SUCCESS"):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, table) if below is None or v < below]
    return versions[-1] if versions else None


def write_version(df: DataFrame, table: str, version: int) -> str:
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, table: str, schema: StructType, below: int | None = None) -> DataFrame:
    """The newest committed version of ``table`` (before ``below``), or an empty frame."""
    version = latest_version(spark, table, below)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, version))


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket, from 0, that rows with this key belong to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, table: str, version: int, key: str, buckets: int) -> None:
    """Write ``df`` as ``version`` of the buckets its rows fall into; other buckets stay as they are.

    A table keeps the number of buckets it was first written with. Several tasks write a large bucket.
    """
    (df.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(version_path(table, version)))


def read_buckets(spark: SparkSession, table: str, schema: StructType, below: int | None = None,
                 only: Collection[int] | None = None) -> DataFrame:
    """The newest committed version (before ``below``) of every bucket, or of those in ``only``."""
    newest: dict[str, str] = {}
    for version in committed_versions(spark, table):
        if below is None or version < below:
            path = version_path(table, version)
            newest |= {name: f"{path}/{name}" for name in list_children(spark, path) if name.startswith("bucket=")}
    paths = [path for name, path in newest.items() if only is None or int(name.removeprefix("bucket=")) in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one Parquet file.

    The stream source lists a folder or a glob; a single file path is turned into a glob
    that matches exactly that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path
