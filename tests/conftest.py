"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tavola.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("tavola-tests", cores=4, shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tavola-test-ckpt-")})
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tavola-test-")


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema from dict rows; missing columns are NULL."""
    from tavola.sources.schemas import SCHEMAS

    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_table(spark, folder: str, table: str, rows: list[dict], file_name: str | None = None) -> str:
    """Write ``rows`` as table ``table`` under ``folder`` (one Parquet folder per table or file name)."""
    path = os.path.join(folder, file_name or f"{table}.parquet")
    frame(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(path)
    return path
