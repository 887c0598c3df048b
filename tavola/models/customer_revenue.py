"""What each restaurant customer will spend in the coming days, to decide whom offers are worth sending to.

Customers are compared with those who looked alike one period earlier: a similar sum spent over the
last year and a similar time since the last order. What those went on to spend, on average, is the
forecast. Averages keep the total right, although most customers spend nothing in a period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.plans.binding import on_tables
from tavola.plans.restaurant import completed

START = "2022-01-01"
DAYS = 90
SPENDING_DAYS = 365
# Groups with fewer customers are too small to average; the sum spent alone then decides.
FEWEST_ALIKE = 30


def _looks(spent: Column, last: Column, day: dt.date) -> list[Column]:
    """Sum spent and time since the last order, both in steps that double."""
    idle = F.datediff(F.lit(str(day)).cast("date"), last) / 30
    return [F.floor(F.log2(1 + spent.cast("double"))).alias("level"), F.floor(F.log2(1 + idle)).alias("idle")]


def customer_revenue_forecast(orders: DataFrame, start: dt.date | str = START, days: int = DAYS) -> DataFrame:
    """(customer_id, expected_revenue) over ``days`` days from ``start`` on.

    Every customer with a completed order before ``start`` gets a row; later orders have no influence. One
    whose spending has no equal among the earlier customers is expected to repeat the last ``days`` days.
    """
    start = dt.date.fromisoformat(str(start))
    earlier = start - dt.timedelta(days=days)
    placed, amount = F.col("order_datetime"), F.coalesce("total_amount", F.lit(0))
    day = lambda at: F.lit(str(at)).cast("date")

    def spent(end: dt.date, length: int) -> Column:
        since = end - dt.timedelta(days=length)
        return F.sum(F.when((placed >= day(since)) & (placed < day(end)), amount).otherwise(0))

    customers = completed(orders).where(F.col("customer_id").isNotNull() & (placed < day(start))).groupBy("customer_id").agg(
        spent(start, SPENDING_DAYS).alias("spent"), F.max(placed).alias("last"), spent(start, days).alias("recent"),
        spent(earlier, SPENDING_DAYS).alias("spent_before"), F.max(F.when(placed < day(earlier), placed)).alias("last_before"))
    known = customers.where("last_before is not null").select(*_looks(F.col("spent_before"), F.col("last_before"), earlier), "recent")
    alike = known.groupBy("level", "idle").agg(F.avg("recent").alias("of_alike"), F.count("*").alias("many")).where(F.col("many") >= FEWEST_ALIKE)
    level = known.groupBy("level").agg(F.avg("recent").alias("of_level"))
    now = customers.select("customer_id", "recent", *_looks(F.col("spent"), F.col("last"), start))
    expected = F.coalesce("of_alike", "of_level", "recent").cast("double")
    return now.join(alike, ["level", "idle"], "left").join(level, "level", "left").select(
        "customer_id", F.greatest(F.lit(0.0), expected).alias("expected_revenue"))


customer_revenue_forecast_at = on_tables(customer_revenue_forecast, orders="current_orders")
