"""Audience-segment panel analyses.

``segment_metrics`` holds at most one row per segment and month label ('July 2020');
about one row in a hundred has no label. ``segment_map`` places a segment in one or
more interest categories: joins fan out to every mapped category, and metrics of
unmapped segments drop out. Labels sort by the month they name, with NULL and
unparseable labels first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import parse_month_label
from tavola.functions.exact import exact_mean
from tavola.operators.ranking import top_k_per_group
from tavola.plans.binding import on_tables


def _calendar_order(label: str = "month_year"):
    return [parse_month_label(label).asc_nulls_first(), F.col(label).asc_nulls_first()]


def mapped_metrics(metrics: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Each metrics row joined to every map row of its segment."""
    return metrics.join(segment_map.select("segment_id", "interest_topic", "interest_category"), "segment_id", "inner")


def months(metrics: DataFrame) -> DataFrame:
    """Distinct month labels (NULL included) in calendar order."""
    return metrics.select("month_year").distinct().orderBy(*_calendar_order())


def segment_count(metrics: DataFrame) -> DataFrame:
    """Distinct segments with metrics."""
    return metrics.agg(F.count_distinct("segment_id").alias("total_segments"))


def topic_count(segment_map: DataFrame) -> DataFrame:
    """Distinct non-NULL interest topics, compared exactly as stored."""
    return segment_map.agg(F.count_distinct("interest_topic").alias("total_topics"))


def multi_category(segment_map: DataFrame) -> DataFrame:
    """Segments mapped to more than one distinct category."""
    out = segment_map.groupBy("segment_id").agg(F.count_distinct("interest_category").alias("category_count"))
    return out.where(F.col("category_count") > 1)


def monthly_score(metrics: DataFrame) -> DataFrame:
    """Exact mean interest score per month label (NULL one group), in calendar order."""
    out = metrics.groupBy("month_year").agg(exact_mean("interest_score").alias("avg_score"))
    return out.orderBy(*_calendar_order())


def top_per_month(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring rows of each month label; ties by smaller segment_id."""
    kept = top_k_per_group(metrics, "month_year", k,
                           [F.col("interest_score").desc_nulls_last(), F.col("segment_id").asc_nulls_first()])
    return kept.select("month_year", "segment_id", "interest_score")


def score_range(metrics: DataFrame) -> DataFrame:
    """Segments whose score ever differs across their rows (time order ignored)."""
    out = metrics.groupBy("segment_id").agg(F.min("interest_score").alias("min_score"),
                                             F.max("interest_score").alias("max_score"))
    return out.where(F.col("max_score") > F.col("min_score"))


def category_composition(metrics: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Exact mean composition per interest category, highest first."""
    out = mapped_metrics(metrics, segment_map).groupBy("interest_category").agg(
        exact_mean("composition").alias("avg_composition"))
    return out.orderBy(F.col("avg_composition").desc_nulls_last(), F.col("interest_category").asc())


def category_top_rankings(metrics: DataFrame, segment_map: DataFrame, max_rank: int = 5) -> DataFrame:
    """Rows ranked within ``max_rank``, counted per category, most first."""
    ranked = metrics.where(F.col("ranking") <= max_rank)
    out = mapped_metrics(ranked, segment_map).groupBy("interest_category").agg(
        F.count(F.lit(1)).alias("ranking_count"))
    return out.orderBy(F.col("ranking_count").desc(), F.col("interest_category").asc())


def top_category_per_month(metrics: DataFrame, segment_map: DataFrame) -> DataFrame:
    """The one category per month with the best rounded mean score; ties by category name."""
    per_category = mapped_metrics(metrics, segment_map).groupBy("month_year", "interest_category").agg(
        exact_mean("interest_score").alias("avg_score"))
    best = top_k_per_group(per_category, "month_year", 1,
                           [F.col("avg_score").desc_nulls_last(), F.col("interest_category").asc_nulls_first()])
    return best.select("month_year", "interest_category", "avg_score").orderBy(*_calendar_order())


def always_top_ranked(metrics: DataFrame, max_rank: int = 3) -> DataFrame:
    """Segments ranked within ``max_rank`` in every month label of the whole panel.

    Relational division: a segment's distinct qualifying months must equal the panel's
    distinct months, a one-row total joined by broadcast.
    """
    panel_months = metrics.agg(F.count_distinct("month_year").alias("_months"))
    per_segment = metrics.where(F.col("ranking") <= max_rank).groupBy("segment_id").agg(
        F.count_distinct("month_year").alias("months_in_top3"))
    out = per_segment.crossJoin(F.broadcast(panel_months)).where(F.col("months_in_top3") == F.col("_months"))
    return out.select("segment_id", "months_in_top3")


def category_ranking(metrics: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Exact mean ranking per category, best (lowest) first."""
    out = mapped_metrics(metrics, segment_map).groupBy("interest_category").agg(
        exact_mean("ranking").alias("avg_ranking"))
    return out.orderBy(F.col("avg_ranking").asc_nulls_last(), F.col("interest_category").asc())


def rank_range(metrics: DataFrame) -> DataFrame:
    """Worst minus best ranking per segment, where positive (time order ignored)."""
    out = metrics.groupBy("segment_id").agg(F.max("ranking").alias("worst_rank"), F.min("ranking").alias("best_rank"))
    out = out.withColumn("rank_improvement", F.col("worst_rank") - F.col("best_rank"))
    return out.where(F.col("rank_improvement") > 0)


def rank_trend(metrics: DataFrame) -> DataFrame:
    """Each segment's best ranking per month next to its best ranking in its previous panel month.

    Rows with a month label that does not parse are left out; repeated rows of a segment
    and month collapse to the best (lowest) ranking. ``rank_change`` is the previous
    ranking minus the current one, so a positive value is an improvement; the first month
    of a segment has no previous month. After the grouping a segment has one row per
    month, so each segment's window is bounded by the number of months in the panel.
    """
    dated = metrics.withColumn("month_start", parse_month_label("month_year")).where(
        F.col("month_start").isNotNull()).groupBy("segment_id", "month_start").agg(F.min("ranking").alias("ranking"))
    w = Window.partitionBy("segment_id").orderBy("month_start")
    out = dated.select(
        "segment_id", "month_start", "ranking",
        F.lag("month_start").over(w).alias("previous_month_start"),
        F.lag("ranking").over(w).alias("previous_ranking"),
    ).withColumn("rank_change", F.col("previous_ranking") - F.col("ranking"))
    return out.orderBy("segment_id", "month_start")


_METRICS = {"metrics": "segment_metrics"}
_METRICS_MAP = {"metrics": "segment_metrics", "segment_map": "segment_map"}

months_at = on_tables(months, **_METRICS)
segment_count_at = on_tables(segment_count, **_METRICS)
topic_count_at = on_tables(topic_count, segment_map="segment_map")
multi_category_at = on_tables(multi_category, segment_map="segment_map")
monthly_score_at = on_tables(monthly_score, **_METRICS)
top_per_month_at = on_tables(top_per_month, **_METRICS)
score_range_at = on_tables(score_range, **_METRICS)
category_composition_at = on_tables(category_composition, **_METRICS_MAP)
category_top_rankings_at = on_tables(category_top_rankings, **_METRICS_MAP)
top_category_per_month_at = on_tables(top_category_per_month, **_METRICS_MAP)
always_top_ranked_at = on_tables(always_top_ranked, **_METRICS)
category_ranking_at = on_tables(category_ranking, **_METRICS_MAP)
rank_range_at = on_tables(rank_range, **_METRICS)
rank_trend_at = on_tables(rank_trend, **_METRICS)
