"""Months in which a segment's interest score moved to a lasting new level.

A series is cut into runs of months so that the squared distance of the scores from their run's
mean, plus a price for every cut, is lowest. The price grows with the series' own month-to-month
noise, so only moves that stand out from it and last are worth a cut.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import parse_month_label
from tavola.plans.binding import on_tables

SHORTEST_RUN = 3
NOISE_PER_CUT = 3


def lowest_cost_cuts(scores: list[Fraction], shortest: int = SHORTEST_RUN) -> tuple[int, ...]:
    """Places where new runs begin. Of equal costs the fewest cuts win, then the earliest.

    Squared distances are exact, so equal splits compare as equal.
    """
    count = len(scores)
    if count < 2 * shortest:
        return ()
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(scores)) / (2 * (count - 1))
    if not noise:
        return ()
    price = NOISE_PER_CUT * math.log(count) * float(noise)
    # Whole numbers instead of fractions: every mean of a run is a multiple of 1 / whole.
    whole = math.lcm(*range(1, count + 1))
    scale = math.lcm(*(score.denominator for score in scores))
    values = [int(score * scale) for score in scores]
    sums, squares = ([0, *itertools.accumulate(part)] for part in (values, [value * value for value in values]))

    def distance(start: int, end: int) -> int:
        return whole * (squares[end] - squares[start]) - whole // (end - start) * (sums[end] - sums[start]) ** 2

    runs = {(start, end): distance(start, end) for start in range(count) for end in range(start + shortest, count + 1)}
    best = {end: (runs[0, end], ()) for end in range(shortest, count + 1)}
    lowest, chosen = best[count][0] / (whole * scale**2), ()
    for cuts in range(1, count // shortest):
        best = {end: min((best[start][0] + runs[start, end], (*best[start][1], start)) for start in range(cuts * shortest, end - shortest + 1))
                for end in range((cuts + 1) * shortest, count + 1)}
        cost = best[count][0] / (whole * scale**2) + cuts * price
        if cost < lowest:
            lowest, chosen = cost, best[count][1]
    return chosen


def change_points(metrics: DataFrame) -> DataFrame:
    """(segment_id, month_start, level_before, level_after): one row per cut of each segment's series.

    A month's score is the mean of the segment's rows in it. Months without a row are skipped, and
    rows whose month does not parse are ignored. A series has a value per month at most, so
    it is short however much data there is.
    """
    months = metrics.select("segment_id", parse_month_label("month_year").alias("month"), "interest_score").where("month is not null")
    scores = months.groupBy("segment_id", "month").agg(F.sum("interest_score").cast("string").alias("total"), F.count("interest_score").alias("rows"))
    series = scores.where("rows > 0").groupBy("segment_id").agg(F.sort_array(F.collect_list(F.struct("month", "total", "rows"))).alias("series"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for segment, told in zip(batch.column("segment_id").to_pylist(), batch.column("series").to_pylist()):
                values = [Fraction(month["total"]) / month["rows"] for month in told]
                cuts = lowest_cost_cuts(values)
                edges = [0, *cuts, len(values)]
                levels = [float(sum(values[a:b]) / (b - a)) for a, b in itertools.pairwise(edges)] if cuts else []
                found += [(segment, told[cut]["month"], *levels[k:k + 2]) for k, cut in enumerate(cuts)]
            kinds = {"segment_id": pa.int64(), "month_start": pa.date32(), "level_before": pa.float64(), "level_after": pa.float64()}
            yield pa.record_batch({name: pa.array([row[k] for row in found], kind) for k, (name, kind) in enumerate(kinds.items())})

    return series.mapInArrow(run, "segment_id long, month_start date, level_before double, level_after double")


change_points_at = on_tables(change_points, metrics="segment_metrics")
