"""Histograms by listed edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge_labels(edges: Sequence[int]) -> list[str]:
    """Labels of the buckets cut at ``edges``: '0-10', '11-20', ..., '46+' for (10, 20, 30, 45)."""
    labels = [f"0-{edges[0]}"]
    labels += [f"{lo + 1}-{hi}" for lo, hi in zip(edges, edges[1:])]
    labels.append(f"{edges[-1] + 1}+")
    return labels


def edge_bucket(value: Column, edges: Sequence[int]) -> Column:
    """Index (0-based) of the bucket of ``value``: value <= edges[0] is 0, ..., above the last edge
    (or NULL) is len(edges). The first match wins, as in a CASE chain."""
    expr = F.when(value <= edges[0], F.lit(0))
    for i, edge in enumerate(edges[1:], start=1):
        expr = expr.when(value <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def label_of(index: Column, edges: Sequence[int]) -> Column:
    """The label of a bucket index from ``edge_bucket``."""
    return F.element_at(F.array(*[F.lit(x) for x in edge_labels(edges)]), index + 1)
