"""Declared schemas of the raw loyalty and delivery tables.

Every table is read with one of these schemas, never an inferred one, so a
file whose physical types drift fails loudly instead of silently changing the
meaning of a column.  All fields are nullable: the raw feeds enforce nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("product_id", T.IntegerType()),
)

MENU = _schema(
    ("product_id", T.IntegerType()),
    ("product_name", T.StringType()),
    ("price", T.IntegerType()),
)

MEMBERS = _schema(
    ("customer_id", T.StringType()),
    ("join_date", T.DateType()),
)

CUSTOMER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pizza_id", T.IntegerType()),
    ("exclusions", T.StringType()),
    ("extras", T.StringType()),
    ("order_time", T.TimestampNTZType()),
)

RUNNER_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_time", T.StringType()),
    ("distance", T.StringType()),
    ("duration", T.StringType()),
    ("cancellation", T.StringType()),
)

RATINGS = _schema(
    ("order_id", T.LongType()),
    ("rating", T.IntegerType()),
    ("comments", T.StringType()),
)

RUNNERS = _schema(
    ("runner_id", T.LongType()),
    ("registration_date", T.DateType()),
)

PIZZA_NAMES = _schema(
    ("pizza_id", T.IntegerType()),
    ("pizza_name", T.StringType()),
)

PIZZA_RECIPES = _schema(
    ("pizza_id", T.IntegerType()),
    ("toppings", T.StringType()),
)

PIZZA_TOPPINGS = _schema(
    ("topping_id", T.IntegerType()),
    ("topping_name", T.StringType()),
)

# Cleaned delivery rows: typed pickup, distance in km with two decimals,
# duration in whole minutes, and '' for a delivered order's cancellation.
CLEAN_DELIVERIES = _schema(
    ("order_id", T.LongType()),
    ("runner_id", T.LongType()),
    ("pickup_time", T.TimestampNTZType()),
    ("distance", T.DecimalType(6, 2)),
    ("duration", T.IntegerType()),
    ("cancellation", T.StringType()),
)

# Cleaned pizza rows, numbered by record_id.
CLEAN_ORDER_ITEMS = _schema(
    ("record_id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("pizza_id", T.IntegerType()),
    ("exclusions", T.StringType()),
    ("extras", T.StringType()),
    ("order_time", T.TimestampNTZType()),
)

# What each courier earned in a month.
COURIER_PAY = _schema(
    ("pay_month", T.DateType()),
    ("runner_id", T.LongType()),
    ("runs", T.LongType()),
    ("km", T.DecimalType(20, 2)),
    ("pay", T.DecimalType(20, 2)),
)

LOYALTY_TABLES = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
}

DELIVERY_TABLES = {
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}

RAW_TABLES = {**LOYALTY_TABLES, **DELIVERY_TABLES, "ratings": RATINGS}
