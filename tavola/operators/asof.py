"""As-of lookups against a per-entity anchor date.

Each event row carries its entity's anchor (a join or change date) after an equi-join on
the entity key. The forward form keeps every row on the earliest date on or after the
anchor; the backward form every row on the latest date strictly before it. Ties are all
kept: identical rows are separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.ranking import rows_at_group_extreme


def first_on_or_after(events: DataFrame, key: str, when: str, anchor: str) -> DataFrame:
    """Rows on each key's earliest ``when`` with ``when >= anchor`` (inclusive, forward)."""
    kept = events.where(F.col(when) >= F.col(anchor))
    return rows_at_group_extreme(kept, [key], when, largest=False)


def last_before(events: DataFrame, key: str, when: str, anchor: str) -> DataFrame:
    """Rows on each key's latest ``when`` with ``when < anchor`` (strict, backward)."""
    kept = events.where(F.col(when) < F.col(anchor))
    return rows_at_group_extreme(kept, [key], when, largest=True)


def within_days(when: str, anchor: str, first_day: int, last_day: int):
    """``anchor + first_day <= when <= anchor + last_day`` (both ends included), as a filter."""
    return F.col(when).between(F.date_add(F.col(anchor), first_day), F.date_add(F.col(anchor), last_day))
