"""Declared schemas of the business tables.

Every reader applies these, so a file with an unexpected layout fails fast instead of
being silently re-typed. Money is ``decimal(12,2)`` and timestamps are wall-clock
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(4, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FOOD_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("channel", T.StringType()),
    ("order_datetime", TS),
    ("total_amount", MONEY),
    ("payment_type", T.StringType()),
    ("order_status", T.StringType()),
    ("rating", T.IntegerType()),
    ("promised_delivery_datetime", TS),
    ("cancel_reason", T.StringType()),
    ("updated_at", TS),
)

ORDER_LINES = _schema(
    ("line_id", T.LongType()),
    ("order_id", T.LongType()),
    ("menu_item_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("item_price", MONEY),
)

PRODUCT_MASTER = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category_name", T.StringType()),
    ("segment_name", T.StringType()),
    ("style_name", T.StringType()),
    ("kind", T.StringType()),
    ("list_price", MONEY),
    ("cost_price", MONEY),
)

RECIPES = _schema(
    ("product_id", T.LongType()),
    ("ingredient_id", T.LongType()),
    ("ingredient_name", T.StringType()),
    ("qty_required", T.IntegerType()),
    ("cost_per_unit", MONEY),
)

PRICE_CHANGES = _schema(
    ("product_id", T.LongType()),
    ("change_date", T.DateType()),
    ("old_price", MONEY),
    ("new_price", MONEY),
)

COURIER_TRIPS = _schema(
    ("trip_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("runner_name", T.StringType()),
    ("order_id", T.LongType()),
    ("pickup_time", TS),
    ("dropoff_time", TS),
)

PURCHASE_LOG = _schema(
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("product_id", T.LongType()),
)

LOYALTY_MEMBERS = _schema(
    ("customer_id", T.LongType()),
    ("join_date", T.DateType()),
)

PLAN_HISTORY = _schema(
    ("customer_id", T.LongType()),
    ("plan_id", T.IntegerType()),
    ("plan_name", T.StringType()),
    ("price", MONEY),
    ("start_date", T.DateType()),
)

SHOP_LINES = _schema(
    ("txn_id", T.LongType()),
    ("prod_id", T.LongType()),
    ("qty", T.IntegerType()),
    ("price", MONEY),
    ("discount", FRACTION),
    ("member", T.BooleanType()),
    ("txn_date", TS),
)

SEGMENT_METRICS = _schema(
    ("segment_id", T.LongType()),
    ("month_year", T.StringType()),
    ("interest_score", MONEY),
    ("composition", MONEY),
    ("ranking", T.IntegerType()),
    ("num_customers", T.LongType()),
)

SEGMENT_MAP = _schema(
    ("segment_id", T.LongType()),
    ("interest_topic", T.StringType()),
    ("interest_category", T.StringType()),
    ("interest_subcategory", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "food_orders": FOOD_ORDERS,
    "order_lines": ORDER_LINES,
    "product_master": PRODUCT_MASTER,
    "recipes": RECIPES,
    "price_changes": PRICE_CHANGES,
    "courier_trips": COURIER_TRIPS,
    "purchase_log": PURCHASE_LOG,
    "loyalty_members": LOYALTY_MEMBERS,
    "plan_history": PLAN_HISTORY,
    "shop_lines": SHOP_LINES,
    "segment_metrics": SEGMENT_METRICS,
    "segment_map": SEGMENT_MAP,
}

# Plan codes of the subscription product, in code order.
PLAN_NAMES: dict[int, str] = {
    0: "trial",
    1: "basic monthly",
    2: "pro monthly",
    3: "annual",
    4: "churn",
}
