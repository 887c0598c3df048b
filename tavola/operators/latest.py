"""Latest version per key: folds a change feed into one current row per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(feed: DataFrame, keys: Sequence[str] | str, version: str | Column,
                   tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Keep, for each key, the row with the greatest ``version``.

    Rows that tie on (key, version) must be copies of each other (the feed's promise), so
    any of them is the current row. ``row_number() == 1`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so only one row per key and map partition
    crosses the network, and column pruning reaches the scan through the window.
    A key's versions are few, so no window partition grows with the data.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    version_col = F.col(version) if isinstance(version, str) else version
    order = [version_col.desc_nulls_last(), *tie_breakers]
    ranked = feed.withColumn("_version_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")
