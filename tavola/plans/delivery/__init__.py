"""Delivery operations: delivery orders, courier trips, recipes, ratings, cancellations.

``delivery`` is the current view of delivery-channel orders (latest version per order,
status trimmed and lower-cased). Trip analyses take ``orders``, the current view of
every channel: a trip counts when its order's current status is 'completed', and an
order with two trips counts twice. Minutes are whole minutes from pickup to drop-off,
truncated toward zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.columns import month_label, whole_minutes
from tavola.functions.exact import exact_mean, exact_ratio, percent, rounded
from tavola.operators.buckets import edge_bucket, label_of
from tavola.operators.materials import ingredient_usage
from tavola.operators.ranking import top_k
from tavola.operators.shares import with_share
from tavola.plans.binding import on_tables
from tavola.plans.restaurant import completed


def trip_minutes():
    """Whole minutes from pickup to drop-off, truncated toward zero."""
    return whole_minutes("pickup_time", "dropoff_time")


def order_lines_of(orders: DataFrame, lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Lines of the given orders, carrying ``columns`` of the order (inner join on order_id)."""
    if not columns:
        return lines.join(orders.select("order_id"), "order_id", "left_semi")
    return lines.join(orders.select("order_id", *columns), "order_id", "inner")


def completed_trips(orders: DataFrame, trips: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Trips whose order's current status is completed, with ``columns`` of that order."""
    done = completed(orders)
    if not columns:
        return trips.join(done.select("order_id"), "order_id", "left_semi")
    return trips.join(done.select("order_id", *columns), "order_id", "inner")


def is_late(dropoff: str = "dropoff_time", promised: str = "promised_delivery_datetime") -> Column:
    """Dropped off strictly after the promise; a NULL on either side is not late."""
    return F.coalesce(F.col(dropoff) > F.col(promised), F.lit(False))


def units_ordered(delivery: DataFrame, lines: DataFrame) -> DataFrame:
    """Units over all lines of delivery orders, whatever their status."""
    return order_lines_of(delivery, lines).agg(F.sum("quantity").cast("bigint").alias("total_pizzas_ordered"))


def total_revenue(delivery: DataFrame) -> DataFrame:
    """Sum of completed delivery order totals, rounded to cents."""
    return completed(delivery).agg(rounded(F.sum("total_amount")).alias("total_revenue"))


def avg_order_value(delivery: DataFrame) -> DataFrame:
    """Exact mean completed delivery order total, rounded to cents."""
    return completed(delivery).agg(exact_mean("total_amount").alias("avg_order_value"))


def top_products(delivery: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units in completed delivery orders; ties by smaller id."""
    per_item = order_lines_of(completed(delivery), lines).groupBy("menu_item_id").agg(
        F.sum("quantity").cast("bigint").alias("qty_sold"))
    named = products.select(F.col("product_id").alias("menu_item_id"), F.col("product_name").alias("pizza_name"))
    out = per_item.join(named, "menu_item_id", "inner").select(
        F.col("menu_item_id").alias("pizza_id"), "pizza_name", "qty_sold")
    return top_k(out, k, [F.col("qty_sold").desc_nulls_last(), F.col("pizza_id").asc()])


def monthly_orders(delivery: DataFrame) -> DataFrame:
    """Completed delivery orders per calendar month, oldest first."""
    out = completed(delivery).groupBy(month_label("order_datetime").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders_count"))
    return out.orderBy("year_month")


def avg_minutes(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Exact mean whole minutes from pickup to drop-off over trips of completed orders."""
    return completed_trips(orders, trips).agg(exact_mean(trip_minutes()).alias("avg_delivery_minutes"))


def time_buckets(orders: DataFrame, trips: DataFrame, edges: Sequence[int] = (10, 20, 30, 45)) -> DataFrame:
    """Trips of completed orders per duration bucket, in bucket order; empty buckets are absent.

    Negative minutes fall in the first bucket and NULL minutes in the last.
    """
    edges = list(edges)
    indexed = completed_trips(orders, trips).select(edge_bucket(trip_minutes(), edges).alias("_bucket"))
    counts = indexed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("orders_count"))
    return counts.orderBy("_bucket").select(label_of(F.col("_bucket"), edges).alias("bucket"), "orders_count")


def runner_throughput(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct completed deliveries per runner, in total and per distinct pickup month."""
    per_runner = completed_trips(orders, trips).groupBy("runner_id", F.col("runner_name").alias("name")).agg(
        F.count_distinct("order_id").alias("deliveries_count"),
        F.count_distinct(month_label("pickup_time")).alias("_months"),
    )
    out = per_runner.withColumn("avg_deliveries_per_month", exact_ratio(F.col("deliveries_count"), F.col("_months")))
    return out.drop("_months").orderBy(F.col("deliveries_count").desc(), F.col("runner_id").asc(), F.col("name").asc())


def late_rate(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Percentage of completed-order trips dropped off after the promised time."""
    rows = completed_trips(orders, trips, ["promised_delivery_datetime"])
    return rows.agg(percent(F.sum(is_late().cast("int")), F.count(F.lit(1))).alias("pct_late_deliveries"))


def monthly_ingredient_usage(delivery: DataFrame, lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Ingredient units used by completed delivery orders per month; by month, then usage descending."""
    dated = order_lines_of(completed(delivery), lines, ["order_datetime"]).withColumn(
        "year_month", month_label("order_datetime"))
    usage = ingredient_usage(dated, recipes, ["year_month"])
    out = usage.select("ingredient_id", "ingredient_name", "year_month",
                       F.col("units_used").alias("total_units_used"))
    return out.orderBy(F.col("year_month").asc(), F.col("total_units_used").desc(), F.col("ingredient_id").asc())


def product_cost(recipes: DataFrame, products: DataFrame) -> DataFrame:
    """Ingredient cost of one unit of each product with a recipe, highest first."""
    cost = recipes.groupBy("product_id").agg(F.sum(F.col("qty_required") * F.col("cost_per_unit")).alias("_cost"))
    out = cost.join(products.select("product_id", "product_name"), "product_id", "inner").select(
        F.col("product_id").alias("pizza_id"), F.col("product_name").alias("pizza_name"),
        rounded("_cost").alias("ingredient_cost"))
    return out.orderBy(F.col("ingredient_cost").desc_nulls_last(), F.col("pizza_id").asc())


def month_bounds(as_of: dt.date | str | Column | None) -> tuple[Column, Column]:
    """[first day of the month containing ``as_of``, first day of the next month); today by default."""
    day = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date"))
    start = F.trunc(day, "month")
    return start, F.add_months(start, 1)


def top_ingredient_costs(delivery: DataFrame, lines: DataFrame, recipes: DataFrame,
                         as_of: dt.date | str | Column | None = None, k: int = 5) -> DataFrame:
    """The ``k`` costliest ingredients used by completed delivery orders in the month of ``as_of``."""
    start, end = month_bounds(as_of)
    in_month = completed(delivery).where((F.col("order_datetime") >= start.cast("timestamp_ntz"))
                                         & (F.col("order_datetime") < end.cast("timestamp_ntz")))
    usage = ingredient_usage(order_lines_of(in_month, lines), recipes)
    out = usage.select("ingredient_id", "ingredient_name", rounded("total_cost").alias("total_cost"))
    return top_k(out, k, [F.col("total_cost").desc_nulls_last(), F.col("ingredient_id").asc()])


def top_rated_products(delivery: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10,
                       distinct_orders: bool = False) -> DataFrame:
    """Best exact mean order rating per product over rated delivery orders (any status).

    The mean is weighted by lines. ``rating_count`` counts rated lines, or distinct rated
    orders with ``distinct_orders``.
    """
    rated = delivery.where(F.col("rating").isNotNull())
    rows = order_lines_of(rated, lines, ["rating"])
    count = F.count_distinct("order_id") if distinct_orders else F.count(F.lit(1))
    per_item = rows.groupBy("menu_item_id").agg(exact_mean("rating").alias("avg_rating"), count.alias("rating_count"))
    named = products.select(F.col("product_id").alias("menu_item_id"), F.col("product_name").alias("pizza_name"))
    out = per_item.join(named, "menu_item_id", "inner").select(
        F.col("menu_item_id").alias("pizza_id"), "pizza_name", "avg_rating", "rating_count")
    return top_k(out, k, [F.col("avg_rating").desc_nulls_last(), F.col("pizza_id").asc()])


def top_rated_products_distinct(delivery: DataFrame, lines: DataFrame, products: DataFrame, k: int = 10
                                ) -> DataFrame:
    """As ``top_rated_products``, counting distinct rated orders."""
    return top_rated_products(delivery, lines, products, k=k, distinct_orders=True)


def price_change_ratings(delivery: DataFrame, lines: DataFrame, price_changes: DataFrame, days: int = 90
                         ) -> DataFrame:
    """Mean rating of each product in the ``days`` before and from each of its price changes.

    A line meets every change of its product whose window, midnight of change - days to
    midnight of change + days (both included), holds the order time; a line near two
    changes counts twice. Before means earlier than midnight of the change date. The
    change list is fixed-size, so the equi-join on product is a broadcast and a hot
    product's lines never gather in one task.
    """
    rows = order_lines_of(delivery, lines, ["order_datetime", "rating"]).select("menu_item_id", "order_datetime",
                                                                              "rating")
    changes = price_changes.select(
        F.col("product_id").alias("menu_item_id"),
        F.col("change_date").cast("timestamp_ntz").alias("_change_at"),
        F.date_sub("change_date", days).cast("timestamp_ntz").alias("_from"),
        F.date_add("change_date", days).cast("timestamp_ntz").alias("_to"),
    )
    pairs = rows.join(changes, "menu_item_id", "inner").where(F.col("order_datetime").between(F.col("_from"),
                                                                                             F.col("_to")))
    before = F.col("order_datetime") < F.col("_change_at")
    out = pairs.groupBy(F.col("menu_item_id").alias("pizza_id")).agg(
        exact_mean(F.when(before, F.col("rating"))).alias("avg_rating_before"),
        exact_mean(F.when(~before, F.col("rating"))).alias("avg_rating_after"),
    )
    return out.orderBy("pizza_id")


def cancellation_reasons(delivery: DataFrame) -> DataFrame:
    """Cancelled delivery orders per reason (NULL is a reason), as a share of all delivery orders."""
    cancelled = delivery.where(F.col("order_status") == "cancelled")
    counts = cancelled.groupBy("cancel_reason").agg(F.count(F.lit(1)).alias("cancelled_count"))
    total = delivery.agg(F.count(F.lit(1)))
    out = with_share(counts, "cancelled_count", total, "pct_of_orders")
    return out.orderBy(F.col("cancelled_count").desc(), F.col("cancel_reason").asc_nulls_first())


def new_vs_returning(delivery: DataFrame) -> DataFrame:
    """First and repeat delivery orders per month, any status.

    A customer's first order is its lowest order_id (NULL customer is one customer). The
    first ids are a grouped minimum joined back on order_id, which spreads a busy
    customer's orders evenly instead of grouping them by customer.
    """
    firsts = delivery.groupBy("customer_id").agg(F.min("order_id").alias("order_id")).select(
        "order_id", F.lit(True).alias("_first"))
    flagged = delivery.select("order_id", "order_datetime").join(firsts, "order_id", "left")
    first = F.coalesce(F.col("_first"), F.lit(False))
    out = flagged.groupBy(month_label("order_datetime").alias("year_month")).agg(
        F.count(F.when(first, 1)).alias("new_customers"),
        F.count(F.when(~first, 1)).alias("returning_customers"),
    )
    return out.orderBy("year_month")


def runner_utilisation(trips: DataFrame) -> DataFrame:
    """Minutes each runner is busy per hour of the day; overlapping trips count once.

    Trips are cut at full hours first, so overlaps are resolved among the few trips of one
    runner in one hour, never over a runner's whole history.
    """
    hour = 3_600_000_000
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    spans = trips.where("dropoff_time > pickup_time").select(
        "runner_id", F.timestamp_diff("MICROSECOND", epoch, "pickup_time").alias("start"),
        F.timestamp_diff("MICROSECOND", epoch, "dropoff_time").alias("end"))
    hours = F.sequence(F.col("start") - F.pmod("start", F.lit(hour)), F.col("end") - 1, F.lit(hour))
    parts = spans.select("*", F.explode(hours).alias("slot")).select(
        "runner_id", "slot", F.greatest("start", "slot").alias("start"), F.least("end", F.col("slot") + hour).alias("end"))
    before = Window.partitionBy("runner_id", "slot").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    busy = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(before)))
    out = parts.withColumn("busy", busy).groupBy(
        "runner_id", (F.pmod("slot", F.lit(24 * hour)) / hour).cast("int").alias("hour_of_day")).agg(
        exact_ratio(F.sum("busy"), F.lit(60_000_000)).alias("busy_minutes"))
    return out.orderBy("runner_id", "hour_of_day")


def peak_trips(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first moment with that many.

    A trip is under way from pickup (included) to drop-off (excluded); without both times in that
    order it is ignored. Trips are cut at midnight, so a day needs no other day's trips. The running
    count is taken per minute first and then inside each minute: no task sorts a whole day.
    """
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    days = F.expr("sequence(to_date(pickup_time), to_date(dropoff_time - interval 1 microsecond))")
    parts = trips.where("dropoff_time > pickup_time").select("pickup_time", "dropoff_time", F.explode(days).alias("day"))
    ends = F.when(F.col("dropoff_time") < next_midnight, F.col("dropoff_time"))
    events = F.explode(F.array(F.struct(F.greatest("pickup_time", midnight).alias("moment"), F.lit(1).alias("change")),
                               F.struct(ends.alias("moment"), F.lit(-1).alias("change")))).alias("event")
    moments = parts.select("day", events).select("day", "event.*").where("moment is not null").groupBy("day", "moment").agg(
        F.sum("change").alias("change")).withColumn("minute", F.hour("moment") * 60 + F.minute("moment"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("day", "minute").agg(F.sum("change").alias("change")).select(
        "day", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("moment"))
    running = moments.withColumn("within", within).join(carried, ["day", "minute"]).withColumn("under_way", F.col("carried") + F.col("within"))
    return running.groupBy("day").agg(
        F.max("under_way").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("under_way"), "moment")).alias("peak_start")).orderBy("day")


_DELIVERY = {"delivery": "delivery_orders"}
_DELIVERY_LINES = {"delivery": "delivery_orders", "lines": "order_lines"}
_DELIVERY_LINES_PRODUCTS = {**_DELIVERY_LINES, "products": "product_master"}
_DELIVERY_LINES_RECIPES = {**_DELIVERY_LINES, "recipes": "recipes"}
_TRIPS = {"orders": "current_orders", "trips": "courier_trips"}

units_ordered_at = on_tables(units_ordered, **_DELIVERY_LINES)
total_revenue_at = on_tables(total_revenue, **_DELIVERY)
avg_order_value_at = on_tables(avg_order_value, **_DELIVERY)
top_products_at = on_tables(top_products, **_DELIVERY_LINES_PRODUCTS)
monthly_orders_at = on_tables(monthly_orders, **_DELIVERY)
avg_minutes_at = on_tables(avg_minutes, **_TRIPS)
time_buckets_at = on_tables(time_buckets, **_TRIPS)
runner_throughput_at = on_tables(runner_throughput, **_TRIPS)
late_rate_at = on_tables(late_rate, **_TRIPS)
monthly_ingredient_usage_at = on_tables(monthly_ingredient_usage, **_DELIVERY_LINES_RECIPES)
product_cost_at = on_tables(product_cost, recipes="recipes", products="product_master")
top_ingredient_costs_at = on_tables(top_ingredient_costs, **_DELIVERY_LINES_RECIPES)
top_rated_products_at = on_tables(top_rated_products, **_DELIVERY_LINES_PRODUCTS)
top_rated_products_distinct_at = on_tables(top_rated_products_distinct, **_DELIVERY_LINES_PRODUCTS)
price_change_ratings_at = on_tables(price_change_ratings, delivery="delivery_orders", lines="order_lines",
                                    price_changes="price_changes")
cancellation_reasons_at = on_tables(cancellation_reasons, **_DELIVERY)
new_vs_returning_at = on_tables(new_vs_returning, **_DELIVERY)
runner_utilisation_at = on_tables(runner_utilisation, trips="courier_trips")
peak_trips_at = on_tables(peak_trips, trips="courier_trips")
