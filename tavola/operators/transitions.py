"""State changes of an entity: next state, and day gaps between two kinds of state.

Inputs are histories with exact repeats removed, so each (entity, state, day) appears
once and an entity's rows are bounded by days x states, not by data volume. That bound
is what keeps the per-entity window in ``with_next`` small even for a very busy entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.exact import exact_ratio


def with_next(history: DataFrame, key: str, order: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Append, for each row, columns of the entity's next row in ``order`` (NULL for the last).

    ``columns`` maps output name to source column.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = history
    for name, source in columns.items():
        out = out.withColumn(name, F.lead(F.col(source)).over(w))
    return out


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.datediff(F.col(day) if isinstance(day, str) else day, F.lit("1970-01-01").cast("date"))


def _per_key_moments(rows: DataFrame, key: str, day: str, prefix: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).cast(T.DecimalType(38, 0)).alias(f"{prefix}_n"),
        F.sum(day_number(day)).cast(T.DecimalType(38, 0)).alias(f"{prefix}_s"),
    )


def mean_pair_gap(from_rows: DataFrame, to_rows: DataFrame, key: str, day: str, places: int = 0) -> Column | DataFrame:
    """Exact mean of (to.day - from.day) over every (from, to) pair sharing ``key``.

    No pair is materialised: per key, the pair gaps sum to n_from x sum_to - n_to x sum_from
    and there are n_from x n_to pairs, so two grouped aggregates and one join on the key
    give the exact mean. Returns a one-row DataFrame with column ``mean_gap``.
    """
    a = _per_key_moments(from_rows, key, day, "a")
    b = _per_key_moments(to_rows, key, day, "b")
    both = a.join(b, key, "inner")
    gap_sum = F.sum(F.col("a_n") * F.col("b_s") - F.col("b_n") * F.col("a_s"))
    pairs = F.sum(F.col("a_n") * F.col("b_n"))
    return both.agg(exact_ratio(gap_sum, pairs, places).alias("mean_gap"))


def pair_gap_bins(from_rows: DataFrame, to_rows: DataFrame, key: str, day: str, width: int) -> DataFrame:
    """Count (from, to) pairs sharing ``key`` by bin = floor((to.day - from.day) / width).

    Each day is split into a block q and a residue r (day = width x q + r). For a pair,
    bin = (q_to - q_from) - [r_to < r_from], so pairs are counted per pair of blocks: the
    residues of one key's block form a list of at most ``width`` values (days are unique
    per key after de-duplication), and the count of pairs with r_to < r_from is computed
    on those lists. Work grows with blocks per key (the key's time span / width), never
    with its number of pairs. Returns columns ``bin`` and ``pairs``.
    """

    def blocks(rows: DataFrame, prefix: str) -> DataFrame:
        d = day_number(day)
        return rows.groupBy(key, F.floor(d / F.lit(width)).cast("bigint").alias(f"{prefix}_q")).agg(
            F.collect_list(F.pmod(d, F.lit(width))).alias(f"{prefix}_r"))

    pairs = blocks(from_rows, "a").join(blocks(to_rows, "b"), key, "inner")
    total = (F.size("a_r").cast("bigint") * F.size("b_r").cast("bigint"))
    lower = F.aggregate(
        "a_r", F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.size(F.filter("b_r", lambda y: y < x)).cast("bigint"),
    )
    step = F.col("b_q") - F.col("a_q")
    parts = pairs.select(
        F.explode(F.array(
            F.struct(step.alias("bin"), (total - lower).alias("pairs")),
            F.struct((step - 1).alias("bin"), lower.alias("pairs")),
        )).alias("part")
    ).select("part.bin", "part.pairs")
    return parts.where(F.col("pairs") > 0).groupBy("bin").agg(F.sum("pairs").alias("pairs"))
