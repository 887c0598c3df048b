"""Clothing-shop sales analyses.

Every ``shop_lines`` row counts, identical rows included. Revenue is qty x price with
no discount taken off: the price is taken as already charged. Product analyses join
``product_master`` on prod_id = product_id (inner); names, categories and segments are
grouped exactly as stored, so products sharing a name merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import month_label, weekday_name, weekday_position
from tavola.functions.exact import as_decimal, exact_mean, exact_ratio
from tavola.plans.binding import on_tables


def revenue():
    """Line revenue: qty x price, the price taken as already charged."""
    return F.col("qty") * F.col("price")


def known_product_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines of products in the product list, with name, category and segment."""
    named = products.select(F.col("product_id").alias("prod_id"), "product_name", "category_name", "segment_name")
    return sales.join(named, "prod_id", "inner")


def total_revenue(sales: DataFrame) -> DataFrame:
    """Exact sum of qty x price over all lines."""
    return sales.agg(as_decimal(F.sum(revenue())).alias("total_revenue"))


def total_quantity(sales: DataFrame) -> DataFrame:
    """Total units sold."""
    return sales.agg(F.sum("qty").cast("bigint").alias("total_quantity"))


def total_transactions(sales: DataFrame) -> DataFrame:
    """Number of distinct transactions."""
    return sales.agg(F.count_distinct("txn_id").alias("total_transactions"))


def avg_transaction_value(sales: DataFrame) -> DataFrame:
    """Revenue per distinct transaction, rounded half away from zero to cents."""
    return sales.agg(exact_ratio(F.sum(revenue()), F.count_distinct("txn_id")).alias("avg_transaction_value"))


def product_quantity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product name, largest first; no limit."""
    out = known_product_lines(sales, products).groupBy("product_name").agg(
        F.sum("qty").cast("bigint").alias("total_sold"))
    return out.orderBy(F.col("total_sold").desc_nulls_last(), F.col("product_name").asc())


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name, largest first; no limit."""
    out = known_product_lines(sales, products).groupBy("product_name").agg(
        as_decimal(F.sum(revenue())).alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc())


def category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category, largest first."""
    out = known_product_lines(sales, products).groupBy("category_name").agg(
        as_decimal(F.sum(revenue())).alias("category_revenue"))
    return out.orderBy(F.col("category_revenue").desc_nulls_last(), F.col("category_name").asc())


def segment_quantity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product segment (NULL is one segment), largest first."""
    out = known_product_lines(sales, products).groupBy("segment_name").agg(
        F.sum("qty").cast("bigint").alias("total_qty"))
    return out.orderBy(F.col("total_qty").desc_nulls_last(), F.col("segment_name").asc_nulls_first())


def category_discount(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Exact mean line discount per category; each line weighs one whatever its qty."""
    return known_product_lines(sales, products).groupBy("category_name").agg(
        exact_mean("discount").alias("avg_discount"))


def discount_impact(sales: DataFrame) -> DataFrame:
    """Revenue as charged, revenue grossed up by the discount, and their difference.

    ``revenue_without_discount`` is the exact sum of qty x price / (1 - discount) over
    lines where that is defined (a NULL discount or a discount of exactly 1 leaves the
    line out of this sum only). Lines are first summed per discount value in Spark; the
    rational sum over those few values (at most one per representable discount) then
    runs in one small pandas group, so the rounding is exact.
    """
    per_discount = sales.groupBy("discount").agg(F.sum(revenue()).alias("revenue"))
    grossed = per_discount.groupBy(F.lit(0).alias("_one")).applyInPandas(
        _gross_up_function(),
        schema="revenue_without_discount decimal(38,2), discount_impact decimal(38,2)",
    ).withColumn("_one", F.lit(0))
    charged = sales.agg(as_decimal(F.sum(revenue())).alias("revenue_with_discount")).withColumn("_one", F.lit(0))
    out = charged.join(F.broadcast(grossed), "_one", "left")
    return out.select("revenue_with_discount", "revenue_without_discount", "discount_impact")


def _gross_up_function():
    """The pandas function summing per-discount revenue exactly.

    It is built as a closure that needs nothing from this package, so it is shipped to
    the Python workers by value and runs even where the package is not installed.
    """

    def gross_up(per_discount):
        from decimal import ROUND_HALF_UP, Decimal
        from fractions import Fraction

        import pandas

        def cents(value):
            if value is None:
                return None
            whole = int(abs(value) * 100 + Fraction(1, 2))  # floor(|x| + 1/2): half away from zero
            signed = -whole if value < 0 else whole
            return (Decimal(signed) / Decimal(100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

        with_total = without_total = None
        for amount, discount in zip(per_discount["revenue"], per_discount["discount"]):
            if amount is None or pandas.isna(amount):
                continue
            rev = Fraction(Decimal(amount))
            with_total = rev if with_total is None else with_total + rev
            if discount is None or pandas.isna(discount) or Decimal(discount) == 1:
                continue
            grossed = rev / (1 - Fraction(Decimal(discount)))
            without_total = grossed if without_total is None else without_total + grossed
        impact = None if with_total is None or without_total is None else with_total - without_total
        return pandas.DataFrame({"revenue_without_discount": [cents(without_total)], "discount_impact": [cents(impact)]})

    return gross_up


def member_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per membership flag (NULL is its own group)."""
    return sales.groupBy("member").agg(as_decimal(F.sum(revenue())).alias("total_revenue"))


def member_transaction_value(sales: DataFrame) -> DataFrame:
    """Revenue per distinct transaction, per membership flag."""
    return sales.groupBy("member").agg(
        exact_ratio(F.sum(revenue()), F.count_distinct("txn_id")).alias("avg_transaction_value"))


def member_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per membership flag and product name; sorted by flag, units descending, name."""
    out = known_product_lines(sales, products).groupBy("member", "product_name").agg(
        F.sum("qty").cast("bigint").alias("total_sold"))
    return out.orderBy(F.col("member").asc_nulls_first(), F.col("total_sold").desc_nulls_last(),
                       F.col("product_name").asc())


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month ('yyyy-MM'), oldest first."""
    out = sales.groupBy(month_label("txn_date").alias("month")).agg(as_decimal(F.sum(revenue())).alias("monthly_revenue"))
    return out.orderBy("month")


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per weekday, Monday first."""
    out = sales.groupBy(weekday_name("txn_date").alias("day_of_week")).agg(as_decimal(F.sum(revenue())).alias("revenue"))
    return out.orderBy(weekday_position("day_of_week"))


def hourly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per hour of day, in hour order."""
    out = sales.groupBy(F.hour("txn_date").alias("hour_of_day")).agg(as_decimal(F.sum(revenue())).alias("revenue"))
    return out.orderBy("hour_of_day")


_SALES = {"sales": "shop_lines"}
_SALES_PRODUCTS = {"sales": "shop_lines", "products": "product_master"}

total_revenue_at = on_tables(total_revenue, **_SALES)
total_quantity_at = on_tables(total_quantity, **_SALES)
total_transactions_at = on_tables(total_transactions, **_SALES)
avg_transaction_value_at = on_tables(avg_transaction_value, **_SALES)
product_quantity_at = on_tables(product_quantity, **_SALES_PRODUCTS)
product_revenue_at = on_tables(product_revenue, **_SALES_PRODUCTS)
category_revenue_at = on_tables(category_revenue, **_SALES_PRODUCTS)
segment_quantity_at = on_tables(segment_quantity, **_SALES_PRODUCTS)
category_discount_at = on_tables(category_discount, **_SALES_PRODUCTS)
discount_impact_at = on_tables(discount_impact, **_SALES)
member_revenue_at = on_tables(member_revenue, **_SALES)
member_transaction_value_at = on_tables(member_transaction_value, **_SALES)
member_products_at = on_tables(member_products, **_SALES_PRODUCTS)
monthly_revenue_at = on_tables(monthly_revenue, **_SALES)
weekday_revenue_at = on_tables(weekday_revenue, **_SALES)
hourly_revenue_at = on_tables(hourly_revenue, **_SALES)
