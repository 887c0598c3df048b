"""Shares of an explicit population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.exact import percent


def with_share(grouped: DataFrame, count_col: str, population: DataFrame, share_col: str,
               places: int = 2) -> DataFrame:
    """Append ``share_col`` = 100 x ``count_col`` / the population total.

    ``population`` is a one-row aggregate (a global ``agg`` always yields exactly one
    row), so broadcasting it is bounded; the join is a one-row nested loop.
    """
    total = population.select(F.col(population.columns[0]).alias("_population"))
    joined = grouped.crossJoin(F.broadcast(total))
    return joined.withColumn(share_col, percent(F.col(count_col), F.col("_population"), places)).drop("_population")
