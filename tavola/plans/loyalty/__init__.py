"""Loyalty programme analyses over the keyless purchase log.

A purchase is a ``purchase_log`` row whose product_id names a ``product_master`` product;
identical rows are separate purchases and are never collapsed. Its price is the
product's list price. Member analyses also join ``loyalty_members`` on customer_id; a
member with a NULL join date keeps no purchases.

Scale notes: the walk-in account can hold a large share of all purchases, so nothing
here ranks a customer's rows in one window. Per-customer extremes are grouped
aggregates (map-side partial aggregation) joined back on (customer_id, date), and the
product list is fixed-size, so its join is a broadcast chosen by Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import month_label
from tavola.functions.exact import as_decimal, percent
from tavola.operators.asof import first_on_or_after, last_before, within_days
from tavola.operators.ranking import rows_at_group_extreme, top_k
from tavola.plans.binding import on_tables


def purchases(log: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases of known products with product_name and price (inner join on product_id)."""
    named = products.select("product_id", "product_name", F.col("list_price").alias("price"))
    return log.join(named, "product_id", "inner")


def member_purchases(log: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases of members with the member's join_date; ``times`` counts identical ones.

    Counting before the join keeps the log of a very busy member from meeting in one task.
    """
    counted = log.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("times"))
    return purchases(counted, products).join(members.select("customer_id", "join_date"), "customer_id", "inner")


def each_purchase(counted: DataFrame) -> DataFrame:
    """One row per purchase again, from rows with ``times``."""
    return counted.withColumn("_purchase", F.explode(F.sequence(F.lit(1), F.col("times")))).drop("_purchase")


def points_expr(rate: int, bonus_product: str, multiplier: int) -> Column:
    """Points of one purchase: price x rate, times ``multiplier`` for the bonus product."""
    base = F.col("price") * F.lit(rate)
    return F.when(F.col("product_name") == F.lit(bonus_product), base * F.lit(multiplier)).otherwise(base)


def customer_spend(log: DataFrame, products: DataFrame) -> DataFrame:
    """List-price spend of each customer over its purchases."""
    return purchases(log, products).groupBy("customer_id").agg(as_decimal(F.sum("price")).alias("total_spent"))


def visit_days(log: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer, whatever the product."""
    return log.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


def first_items(log: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase on each customer's first purchase date, duplicates included."""
    firsts = rows_at_group_extreme(purchases(log, products), ["customer_id"], "order_date", largest=False)
    return firsts.select("customer_id", "product_name")


def most_purchased_item(log: DataFrame, products: DataFrame) -> DataFrame:
    """The product name bought most often; ties go to the smaller name."""
    counts = purchases(log, products).groupBy("product_name").agg(F.count(F.lit(1)).alias("total_orders"))
    return top_k(counts, 1, [F.col("total_orders").desc(), F.col("product_name").asc_nulls_first()])


def favourite_items(log: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's most bought product names, all ties returned."""
    counts = purchases(log, products).groupBy("customer_id", "product_name").agg(
        F.count(F.lit(1)).alias("order_count"))
    best = rows_at_group_extreme(counts, ["customer_id"], "order_count", largest=True)
    return best.select("customer_id", "product_name", "order_count")


def first_items_after_joining(log: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases on each member's earliest purchase date on or after joining."""
    rows = first_on_or_after(member_purchases(log, products, members), "customer_id", "order_date", "join_date")
    return each_purchase(rows).select("customer_id", "product_name", "order_date")


def last_items_before_joining(log: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases on each member's latest purchase date strictly before joining."""
    rows = last_before(member_purchases(log, products, members), "customer_id", "order_date", "join_date")
    return each_purchase(rows).select("customer_id", "product_name", "order_date")


def spend_before_joining(log: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases and spend of each member strictly before joining; members with none are absent."""
    kept = member_purchases(log, products, members).where(F.col("order_date") < F.col("join_date"))
    return kept.groupBy("customer_id").agg(
        F.sum("times").alias("total_items"), as_decimal(F.sum(F.col("price") * F.col("times"))).alias("total_amount"))


def points(log: DataFrame, products: DataFrame, rate: int = 10, bonus_product: str = "sushi",
           multiplier: int = 2) -> DataFrame:
    """Loyalty points of every purchasing customer, members or not."""
    return purchases(log, products).groupBy("customer_id").agg(
        as_decimal(F.sum(points_expr(rate, bonus_product, multiplier))).alias("total_points"))


def first_week_points(log: DataFrame, products: DataFrame, members: DataFrame, last_day: int = 6,
                      rate: int = 10, bonus_product: str = "sushi", multiplier: int = 2) -> DataFrame:
    """Points per member and product from the join day to join day + ``last_day``, both included.

    No extra first-week bonus is applied; every product is returned, sorted by customer,
    then points descending.
    """
    kept = member_purchases(log, products, members).where(within_days("order_date", "join_date", 0, last_day))
    out = kept.groupBy("customer_id", "product_name").agg(
        as_decimal(F.sum(points_expr(rate, bonus_product, multiplier) * F.col("times"))).alias("points"))
    return out.orderBy(F.col("customer_id").asc(), F.col("points").desc(), F.col("product_name").asc())


def member_retention(log: DataFrame, members: DataFrame, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per join month, members and how many bought within the first N days of membership.

    A member is active within N days when it has a purchase (any product, known or not)
    dated from its join day to join day + N - 1. Purchases are first reduced to distinct
    (customer, date) pairs, which bounds a busy customer's rows by days; each member's
    first purchase gap is then a grouped minimum. Members with a NULL join date have no
    cohort and are left out. ``pct_active_<N>d`` is 100 x active / members, rounded half
    away from zero to two places.
    """
    days = log.select("customer_id", "order_date").distinct()
    dated = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    gaps = days.join(dated, "customer_id", "inner").where(F.col("order_date") >= F.col("join_date")).groupBy(
        "customer_id").agg(F.min(F.datediff("order_date", "join_date")).alias("_first_gap"))
    cohort = dated.join(gaps, "customer_id", "left").withColumn("join_month", month_label("join_date"))
    counts = [F.count(F.when(F.col("_first_gap") < n, 1)).alias(f"active_{n}d") for n in horizons]
    out = cohort.groupBy("join_month").agg(F.count(F.lit(1)).alias("members"), *counts)
    shares = [percent(F.col(f"active_{n}d"), F.col("members")).alias(f"pct_active_{n}d") for n in horizons]
    return out.select("join_month", "members", *[f"active_{n}d" for n in horizons], *shares).orderBy("join_month")


_LOG_PRODUCTS = {"log": "purchase_log", "products": "product_master"}
_LOG_PRODUCTS_MEMBERS = {**_LOG_PRODUCTS, "members": "loyalty_members"}

customer_spend_at = on_tables(customer_spend, **_LOG_PRODUCTS)
visit_days_at = on_tables(visit_days, log="purchase_log")
first_items_at = on_tables(first_items, **_LOG_PRODUCTS)
most_purchased_item_at = on_tables(most_purchased_item, **_LOG_PRODUCTS)
favourite_items_at = on_tables(favourite_items, **_LOG_PRODUCTS)
first_items_after_joining_at = on_tables(first_items_after_joining, **_LOG_PRODUCTS_MEMBERS)
last_items_before_joining_at = on_tables(last_items_before_joining, **_LOG_PRODUCTS_MEMBERS)
spend_before_joining_at = on_tables(spend_before_joining, **_LOG_PRODUCTS_MEMBERS)
points_at = on_tables(points, **_LOG_PRODUCTS)
first_week_points_at = on_tables(first_week_points, **_LOG_PRODUCTS_MEMBERS)
member_retention_at = on_tables(member_retention, log="purchase_log", members="loyalty_members")
