"""Paths of shared storage."""

from __future__ import annotations

from tavola.sources.storage import qualified


def test_paths_without_a_scheme_lie_in_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert qualified(spark, "/shared/records") == "file:///shared/records"
    assert qualified(spark, "file:/shared/records") == "file:///shared/records"
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    conf.set("fs.viewfs.mounttable.cluster.link./shared", "file:///tmp")
    try:
        assert qualified(spark, "/shared/records") == "viewfs://cluster/shared/records"
    finally:
        conf.set("fs.defaultFS", before)
