"""Cross-domain operational reports: runner scorecards, customer summaries, ingredient
cost, trip facts and approximate KPIs for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.columns import month_label, whole_minutes
from tavola.functions.exact import as_decimal, exact_mean, percent
from tavola.operators.materials import ingredient_usage
from tavola.plans.binding import on_tables
from tavola.plans.delivery import completed_trips, is_late, order_lines_of, trip_minutes
from tavola.plans.restaurant import completed

# Registers of a distinct-count sketch, as a power of two; errors stay near 1%.
SKETCH_LOG_SIZE = 14
# Accuracy of the quantile sketch: rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def _scorecard(orders: DataFrame, trips: DataFrame, by: list) -> DataFrame:
    joined = trips.join(orders.select("order_id", "order_status", "promised_delivery_datetime"), "order_id", "left")
    done = F.coalesce(F.col("order_status") == "completed", F.lit(False))
    return joined.groupBy("runner_id", *by).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(done, 1)).alias("completed_trips"),
        exact_mean(F.when(done, trip_minutes())).alias("avg_minutes"),
        percent(F.count(F.when(done & is_late(), 1)), F.count(F.when(done, 1))).alias("pct_late"),
    )


def runner_scorecard(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Per runner: trips, trips of completed orders, their mean minutes and late share.

    Every trip counts in ``trips``; a trip whose order has no current row is not completed.
    """
    return _scorecard(orders, trips, []).orderBy("runner_id")


def runner_monthly_scorecard(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """The runner scorecard per calendar month of pickup ('yyyy-MM'; NULL pickups form their own month).

    Rows per runner grow with months, not with trips, so courier performance can be
    followed over time.
    """
    out = _scorecard(orders, trips, [month_label("pickup_time").alias("year_month")])
    return out.select("runner_id", "year_month", "trips", "completed_trips", "avg_minutes", "pct_late").orderBy(
        "runner_id", F.col("year_month").asc_nulls_first())


def customer_order_summary(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Per customer with a completed order: count, revenue, first and last order time, membership."""
    done = completed(orders).where(F.col("customer_id").isNotNull())
    per_customer = done.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        as_decimal(F.sum("total_amount")).alias("completed_revenue"),
        F.min("order_datetime").alias("first_completed_at"),
        F.max("order_datetime").alias("last_completed_at"),
    )
    member_ids = members.select("customer_id").distinct().withColumn("_member", F.lit(True))
    out = per_customer.join(member_ids, "customer_id", "left")
    return out.withColumn("is_member", F.coalesce(F.col("_member"), F.lit(False))).drop("_member")


def ingredient_monthly_cost(orders: DataFrame, lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Ingredient units and exact cost consumed by completed orders of all channels, per month."""
    dated = order_lines_of(completed(orders), lines, ["order_datetime"]).withColumn(
        "year_month", month_label("order_datetime"))
    usage = ingredient_usage(dated, recipes, ["year_month"])
    out = usage.select("ingredient_id", "year_month", "ingredient_name", "units_used",
                       as_decimal("total_cost").alias("total_cost"))
    return out.orderBy("year_month", "ingredient_id")


def trip_facts(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per trip whose order has a current row: status, whole minutes and lateness."""
    joined = trips.join(orders.select("order_id", "order_status", "promised_delivery_datetime"), "order_id", "inner")
    return joined.select(
        "trip_id", "runner_id", "order_id", "order_status",
        whole_minutes("pickup_time", "dropoff_time").alias("minutes"),
        is_late().alias("is_late"),
    )


def approx_monthly_active_customers(orders: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Approximate distinct customers with a completed order per month (HyperLogLog sketches).

    The sketch merges map-side, so a month's estimate never needs its distinct ids in
    one place; a sketch has ``2 ** log_size`` registers.
    """
    out = completed(orders).groupBy(month_label("order_datetime").alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)).cast("double").alias("approx_customers"))
    return out.orderBy("year_month")


def approx_delivery_minutes_percentiles(orders: DataFrame, trips: DataFrame,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip minutes over completed orders."""
    minutes = completed_trips(orders, trips).select(trip_minutes().alias("minutes")).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    out = minutes.agg(q.alias("_q"))
    return out.select(*[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def order_amount_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose recorded total and lines disagree, whatever their channel and status.

    ``order_amount`` is the order's total, NULL without an order; ``lines_amount`` the exact sum
    of its lines (a NULL quantity adds 0), NULL without lines. A side that is missing differs
    from any amount, so orders without lines and lines without an order are listed too.
    """
    recorded = orders.select("order_id", F.lit(True).alias("has_order"), F.col("total_amount").alias("order_amount"))
    charged = lines.groupBy("order_id").agg(
        as_decimal(F.sum(F.coalesce("quantity", F.lit(0)) * F.col("item_price"))).alias("lines_amount"))
    both = recorded.join(charged, "order_id", "full").where(~F.col("order_amount").eqNullSafe(F.col("lines_amount")))
    return both.select("order_id", F.coalesce("has_order", F.lit(False)).alias("has_order"), "order_amount", "lines_amount",
                       as_decimal(F.col("order_amount") - F.col("lines_amount")).alias("difference"))


def daily_sales(orders: DataFrame, lines: DataFrame, shop: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per day, channel and product over the restaurant and the shop.

    Restaurant sales are the lines of completed orders, shop sales all shop lines, under the
    channel 'shop'. Prices are as charged; a NULL quantity adds 0. Products missing from the
    product list keep a NULL name and category.
    """
    served = order_lines_of(completed(orders), lines, ["order_datetime", "channel"]).select(
        F.to_date("order_datetime").alias("sales_date"), "channel", F.col("menu_item_id").alias("product_id"), "quantity", F.col("item_price").alias("price"))
    sold = shop.select(F.to_date("txn_date").alias("sales_date"), F.lit("shop").alias("channel"), F.col("prod_id").alias("product_id"),
                       F.col("qty").alias("quantity"), "price")
    quantity = F.coalesce("quantity", F.lit(0))
    totals = served.union(sold).groupBy("sales_date", "channel", "product_id").agg(
        F.sum(quantity).cast("bigint").alias("units"), as_decimal(F.sum(quantity * F.col("price"))).alias("revenue"))
    named = products.select("product_id", "product_name", "category_name")
    return totals.join(named, "product_id", "left").select(
        "sales_date", "channel", "product_id", "product_name", "category_name", "units", "revenue")


_TRIPS = {"orders": "current_orders", "trips": "courier_trips"}

runner_scorecard_at = on_tables(runner_scorecard, **_TRIPS)
runner_monthly_scorecard_at = on_tables(runner_monthly_scorecard, **_TRIPS)
customer_order_summary_at = on_tables(customer_order_summary, orders="current_orders", members="loyalty_members")
ingredient_monthly_cost_at = on_tables(ingredient_monthly_cost, orders="current_orders", lines="order_lines",
                                       recipes="recipes")
trip_facts_at = on_tables(trip_facts, **_TRIPS)
approx_monthly_active_customers_at = on_tables(approx_monthly_active_customers, orders="current_orders")
approx_delivery_minutes_percentiles_at = on_tables(approx_delivery_minutes_percentiles, **_TRIPS)
order_amount_reconciliation_at = on_tables(order_amount_reconciliation, orders="current_orders", lines="order_lines")
daily_sales_at = on_tables(daily_sales, orders="current_orders", lines="order_lines", shop="shop_lines", products="product_master")
