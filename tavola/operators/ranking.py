"""Top-k, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; ``order`` must end in a unique tie-break.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each partition keeps
    its own k best rows and only those reach the final merge, so there is no full sort.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, k: int, order: Sequence[Column]) -> DataFrame:
    """At most ``k`` rows per group, first in ``order`` (which ends in a unique tie-break).

    Filtering ``row_number() <= k`` lets Spark add a partial ``WindowGroupLimit`` below the
    shuffle, so a large group sends at most k rows per map partition.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_group_rank", F.row_number().over(w)).where(F.col("_group_rank") <= k).drop("_group_rank")


def rows_at_group_extreme(df: DataFrame, group: Sequence[str], value: str, *, largest: bool = True) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum (or minimum), ties included.

    The extreme is a grouped aggregate (partial aggregation splits a hot group across map
    tasks) joined back on (group, value), so a hot group's rows spread over the join's
    partitions by value instead of landing in a single window task.
    """
    extreme = (F.max if largest else F.min)(value).alias(value)
    best = df.groupBy(*group).agg(extreme)
    return df.join(best, [*group, value], "inner")
