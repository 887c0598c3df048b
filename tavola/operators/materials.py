"""Bill-of-materials rollup: ingredient usage from sold units and recipes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingredient_usage(lines: DataFrame, recipes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ingredient units and cost consumed by order lines, per ingredient and ``by`` columns.

    ``lines`` has menu_item_id, quantity and the ``by`` columns. Units are summed per item
    (and ``by``) **before** the recipe join, so the fan-out join sees one row per item
    and group instead of one per line; the recipe list is fixed-size and broadcast by
    Spark's size check. Lines with NULL quantity use nothing.

    Returns ingredient_id, ingredient_name, ``by``..., units_used (bigint) and
    total_cost (exact decimal).
    """
    by = list(by)
    per_item = (lines.where(F.col("quantity").isNotNull())
                .groupBy("menu_item_id", *by).agg(F.sum("quantity").alias("item_units")))
    bom = recipes.select(F.col("product_id").alias("menu_item_id"), "ingredient_id", "ingredient_name",
                         "qty_required", "cost_per_unit")
    fanned = per_item.join(bom, "menu_item_id", "inner")
    units = F.col("item_units") * F.col("qty_required")
    return fanned.groupBy("ingredient_id", "ingredient_name", *by).agg(
        F.sum(units).cast("bigint").alias("units_used"),
        F.sum(units * F.col("cost_per_unit")).alias("total_cost"),
    )
