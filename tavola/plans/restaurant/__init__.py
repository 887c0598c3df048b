"""Restaurant order KPIs over all channels.

``orders`` is the current view of the order feed (one row per order_id, status trimmed
and lower-cased; see ``tavola.sources.tables.current_orders``). A completed order is one
whose current status is 'completed'. Every sum of money is exact and rounded half away
from zero only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import month_label, status_is, weekday_name, weekday_position, year_range
from tavola.functions.exact import as_decimal, exact_mean, rounded
from tavola.operators.latest import latest_per_key
from tavola.operators.ranking import top_k
from tavola.operators.shares import with_share
from tavola.plans.binding import on_tables


def completed(orders: DataFrame) -> DataFrame:
    """Current orders whose status is 'completed'."""
    return orders.where(F.col("order_status") == "completed")


def completed_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines of completed orders (a semi join: lines of unknown orders drop out)."""
    return lines.join(completed(orders).select("order_id"), "order_id", "left_semi")


def _item_totals(orders: DataFrame, lines: DataFrame, products: DataFrame, measure, name: str) -> DataFrame:
    """Aggregate completed lines per menu item, then attach the product (inner join).

    Aggregating before the product join keeps the join at one row per item; the product
    list is fixed-size, so Spark's size-checked broadcast takes it.
    """
    per_item = completed_lines(orders, lines).groupBy("menu_item_id").agg(measure.alias(name))
    named = products.select(F.col("product_id").alias("menu_item_id"), F.col("product_name").alias("item_name"),
                            "list_price", "cost_price")
    return per_item.join(named, "menu_item_id", "inner")


def total_revenue(orders: DataFrame) -> DataFrame:
    """Sum of completed order totals, rounded to cents; NULL when no completed order has an amount."""
    return completed(orders).agg(rounded(F.sum("total_amount")).alias("total_revenue"))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Number of completed orders (the current view has one row per order)."""
    return completed(orders).agg(F.count(F.lit(1)).alias("total_completed_orders"))


def avg_order_value(orders: DataFrame) -> DataFrame:
    """Exact mean completed order total, rounded to cents."""
    return completed(orders).agg(exact_mean("total_amount").alias("avg_order_value"))


def top_items_by_quantity(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` menu items with the most units in completed orders; ties by smaller id."""
    items = _item_totals(orders, lines, products, F.sum("quantity"), "total_quantity_sold")
    return top_k(items.select("menu_item_id", "item_name", "total_quantity_sold"), k,
                 [F.col("total_quantity_sold").desc_nulls_last(), F.col("menu_item_id").asc()])


def top_items_by_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` menu items with the most line revenue (quantity x price charged) in completed orders."""
    items = _item_totals(orders, lines, products, F.sum(F.col("quantity") * F.col("item_price")), "revenue")
    items = items.select("menu_item_id", "item_name", rounded("revenue").alias("revenue_generated"))
    return top_k(items, k, [F.col("revenue_generated").desc_nulls_last(), F.col("menu_item_id").asc()])


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per calendar month ('yyyy-MM'), oldest first; empty months are absent."""
    out = (completed(orders).groupBy(month_label("order_datetime").alias("year_month"))
           .agg(rounded(F.sum("total_amount")).alias("monthly_revenue")))
    return out.orderBy("year_month")


def repeat_customers(orders: DataFrame, more_than: int = 1) -> DataFrame:
    """Customers with more than ``more_than`` completed orders, most orders first."""
    out = (completed(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("completed_orders"))
           .where(F.col("completed_orders") > more_than))
    return out.orderBy(F.col("completed_orders").desc(), F.col("customer_id").asc_nulls_first())


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest completed revenue, with their order counts."""
    per_customer = completed(orders).groupBy("customer_id").agg(
        rounded(F.sum("total_amount")).alias("lifetime_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
    )
    return top_k(per_customer, k, [F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()])


def item_gross_profit(orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` items by completed units x (list price - cost price); the price charged is ignored."""
    items = _item_totals(orders, lines, products, F.sum("quantity"), "qty_sold")
    items = items.select(
        "menu_item_id", "item_name", "list_price", "cost_price", "qty_sold",
        rounded(F.col("qty_sold") * (F.col("list_price") - F.col("cost_price"))).alias("approx_gross_profit"),
    )
    return top_k(items, k, [F.col("approx_gross_profit").desc_nulls_last(), F.col("menu_item_id").asc()])


def peak_hour(orders: DataFrame) -> DataFrame:
    """The hour of day with the most completed revenue; ties go to the earlier hour."""
    hours = (completed(orders).groupBy(F.hour("order_datetime").alias("hour_of_day"))
             .agg(rounded(F.sum("total_amount")).alias("revenue")))
    return top_k(hours, 1, [F.col("revenue").desc_nulls_last(), F.col("hour_of_day").asc()])


def weekday_orders(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per weekday, Monday first."""
    out = (completed(orders).groupBy(weekday_name("order_datetime").alias("day_of_week"))
           .agg(F.count(F.lit(1)).alias("orders_count"), rounded(F.sum("total_amount")).alias("revenue")))
    return out.orderBy(weekday_position("day_of_week"))


def lost_customers(orders: DataFrame, year_a: int = 2020, year_b: int = 2021) -> DataFrame:
    """Customers with a completed order in ``year_a`` and none in ``year_b``.

    Orders without a customer can't be matched between years, so those of ``year_a`` count as
    one lost customer.
    """
    in_a, in_b = year_range("order_datetime", year_a), year_range("order_datetime", year_b)
    years = completed(orders).where(in_a | in_b).groupBy("customer_id").agg(
        F.bool_or(in_a).alias("in_a"), F.bool_or(in_b).alias("in_b"))
    lost = years.where(F.col("in_a") & (F.col("customer_id").isNull() | ~F.col("in_b")))
    return lost.agg(F.count(F.lit(1)).alias("customers_lost"))


def avg_items_per_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact mean units per completed order that has lines."""
    per_order = completed_lines(orders, lines).groupBy("order_id").agg(F.sum("quantity").alias("items"))
    return per_order.agg(exact_mean("items").alias("avg_items_per_order"))


def payment_mix(orders: DataFrame) -> DataFrame:
    """Each payment type's share of completed orders, largest first (NULL is one type)."""
    counts = completed(orders).groupBy("payment_type").agg(F.count(F.lit(1)).alias("orders_count"))
    out = with_share(counts, "orders_count", counts.agg(F.sum("orders_count")), "pct_of_orders")
    return out.orderBy(F.col("orders_count").desc(), F.col("payment_type").asc_nulls_first())


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """How each month's completed revenue changed from one closing month to the next.

    ``feed`` holds every order version. At the end of a closing month only versions updated until
    then are known, and the latest of an order counts. A version therefore adds its amount to its
    own month and takes back what the order's version before it had added, in whichever
    month that was. ``revenue`` is the running total of these changes.
    """
    amount = F.when(status_is("completed"), F.coalesce("total_amount", F.lit(0))).otherwise(0)
    versions = latest_per_key(feed.select("order_id", "updated_at", month_label("updated_at").alias("closing_month"),
                                          month_label("order_datetime").alias("year_month"), amount.alias("amount")),
                              ["order_id", "closing_month"], "updated_at")
    before = F.lag(F.struct("year_month", (-F.col("amount")).alias("amount"))).over(Window.partitionBy("order_id").orderBy("closing_month"))
    parts = versions.withColumn("before", before).select(
        "closing_month", F.explode(F.array(F.struct("year_month", "amount"), "before")).alias("part"))
    changes = parts.where("part is not null").groupBy("part.year_month", "closing_month").agg(
        as_decimal(F.sum("part.amount")).alias("revenue_change")).where("revenue_change <> 0")
    revenue = F.sum("revenue_change").over(Window.partitionBy("year_month").orderBy("closing_month"))
    return changes.select("year_month", "closing_month", as_decimal(revenue).alias("revenue"), "revenue_change").orderBy(
        "year_month", "closing_month")


_ORDERS = {"orders": "current_orders"}
_ORDERS_LINES = {"orders": "current_orders", "lines": "order_lines"}
_ORDERS_LINES_PRODUCTS = {"orders": "current_orders", "lines": "order_lines", "products": "product_master"}

total_revenue_at = on_tables(total_revenue, **_ORDERS)
completed_orders_at = on_tables(completed_orders, **_ORDERS)
avg_order_value_at = on_tables(avg_order_value, **_ORDERS)
top_items_by_quantity_at = on_tables(top_items_by_quantity, **_ORDERS_LINES_PRODUCTS)
top_items_by_revenue_at = on_tables(top_items_by_revenue, **_ORDERS_LINES_PRODUCTS)
monthly_revenue_at = on_tables(monthly_revenue, **_ORDERS)
repeat_customers_at = on_tables(repeat_customers, **_ORDERS)
top_customers_at = on_tables(top_customers, **_ORDERS)
item_gross_profit_at = on_tables(item_gross_profit, **_ORDERS_LINES_PRODUCTS)
peak_hour_at = on_tables(peak_hour, **_ORDERS)
weekday_orders_at = on_tables(weekday_orders, **_ORDERS)
lost_customers_at = on_tables(lost_customers, **_ORDERS)
avg_items_per_order_at = on_tables(avg_items_per_order, **_ORDERS_LINES)
payment_mix_at = on_tables(payment_mix, **_ORDERS)
revenue_restatements_at = on_tables(revenue_restatements, feed="food_orders")
