"""How many units of each ingredient the kitchen will use on each coming day.

The forecast is an ingredient's recent daily level plus its weekday pattern. The pattern counts
only as far as weekdays differ by more than the days of one weekday do among themselves: steady
habits come through whole, chance differences are left out.

All of it follows from sums per ingredient and weekday, so lines are added up per day and menu
item before they meet the recipes, and no series is gathered anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.plans.binding import on_tables
from tavola.plans.delivery import order_lines_of
from tavola.plans.restaurant import completed

START = "2022-01-01"
DAYS = 28
# Level and pattern come from this many weeks before the start.
RECENT_WEEKS = 26


def daily_use(orders: DataFrame, lines: DataFrame, recipes: DataFrame, first: str, end: str) -> DataFrame:
    """(ingredient_id, day, units) used by completed orders from ``first`` up to, but not on, ``end``."""
    placed = F.col("order_datetime")
    in_time = completed(orders).where((placed >= F.lit(first).cast("date")) & (placed < F.lit(end).cast("date")))
    sold = order_lines_of(in_time, lines, ["order_datetime"]).groupBy(
        F.to_date("order_datetime").alias("day"), F.col("menu_item_id").alias("product_id")).agg(F.sum("quantity").alias("sold"))
    return sold.join(recipes.select("product_id", "ingredient_id", "qty_required"), "product_id").groupBy("ingredient_id", "day").agg(
        F.sum(F.col("sold") * F.col("qty_required")).alias("units"))


def weekday_forecast(use: DataFrame, end: str) -> DataFrame:
    """(ingredient_id, weekday, units): expected use on each weekday; days without a row had none.

    An ingredient's history starts in the week, counted back from ``end``, of its first use.
    """
    weeks_ago = F.floor((F.datediff(F.lit(end).cast("date"), "day") - 1) / 7) + 1
    sums = use.groupBy("ingredient_id", F.weekday("day").alias("weekday")).agg(
        F.sum("units").alias("total"), F.sum(F.col("units").cast("double") * F.col("units")).alias("squares"), F.max(weeks_ago).alias("weeks"))
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    whole = sums.select("ingredient_id").distinct().select("ingredient_id", weekdays).join(sums, ["ingredient_id", "weekday"], "left")
    every = Window.partitionBy("ingredient_id")
    weeks, own = F.max("weeks").over(every), F.coalesce("total", F.lit(0))
    means = whole.select("ingredient_id", "weekday", weeks.alias("weeks"), (own / weeks).alias("mean"), F.sum("squares").over(every).alias("squares"))
    mean = F.avg("mean").over(every)
    between = F.col("weeks") * F.sum(F.pow(F.col("mean") - F.col("level"), 2)).over(every) / 6
    within = (F.col("squares") - F.col("weeks") * F.sum(F.pow("mean", F.lit(2))).over(every)) / F.greatest(F.lit(1), 7 * (F.col("weeks") - 1))
    trusted = F.greatest(F.lit(0.0), 1 - F.greatest(F.lit(0.0), F.col("within")) / F.col("between"))
    compared = means.withColumn("level", mean).withColumn("between", between).withColumn("within", within)
    units = F.col("level") + F.when((F.col("between") > 0) & (F.col("weeks") > 1), trusted).otherwise(0.0) * (F.col("mean") - F.col("level"))
    return compared.select("ingredient_id", "weekday", F.greatest(F.lit(0.0), units).alias("units"))


def ingredient_demand_forecast(orders: DataFrame, lines: DataFrame, recipes: DataFrame, start: dt.date | str = START,
                               days: int = DAYS, recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """(ingredient_id, day, units) for every ingredient of a recipe and each of ``days`` days from ``start`` on.

    Orders on or after ``start`` have no influence. An ingredient that was not used recently gets 0.
    """
    start = dt.date.fromisoformat(str(start))
    first = start - dt.timedelta(weeks=recent_weeks)
    expected = weekday_forecast(daily_use(orders, lines, recipes, str(first), str(start)), str(start))
    coming = F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(start + dt.timedelta(days=days - 1))).cast("date"))).alias("day")
    wanted = recipes.select("ingredient_id").distinct().select("ingredient_id", coming).withColumn("weekday", F.weekday("day"))
    return wanted.join(expected, ["ingredient_id", "weekday"], "left").select(
        "ingredient_id", "day", F.coalesce("units", F.lit(0.0)).alias("units")).orderBy("ingredient_id", "day")


ingredient_demand_forecast_at = on_tables(ingredient_demand_forecast, orders="current_orders", lines="order_lines", recipes="recipes")
