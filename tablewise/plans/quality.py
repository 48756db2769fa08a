"""Data-quality checks: quarantine tables and a profile of missing spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import (
    DIGITS,
    id_pieces,
    is_delivered,
    is_missing,
    parse_pickup,
    starts_with_digit,
    strip,
)
from tablewise.sources.readers import Tables
from tablewise.sources.store import store_table


def _is_bad_list(c: str, known: str) -> Column:
    """Whether some piece of a list is neither blank nor one of the ids in array ``known``."""
    listed = lambda p: F.coalesce(p.rlike(DIGITS) & F.array_contains(known, p.try_cast("int")), F.lit(False))
    return ~is_missing(c) & F.exists(id_pieces(c), lambda p: (p != "") & ~listed(p))


def validate_order_items(
    customer_orders: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Pizza rows failing a check, with the first failed check as ``reason``.

    Every check runs inside the row; the topping catalogue comes along as one array of ids.
    """
    named = pizza_names.select(F.col("pizza_id").alias("__pid"), F.lit(True).alias("__named"))
    catalogue = pizza_toppings.agg(F.collect_set("topping_id").alias("__ids"))
    rows = customer_orders.join(named, F.col("pizza_id") == F.col("__pid"), "left").crossJoin(F.broadcast(catalogue))
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("pizza_id").isNull(), "null_pizza")
        .when(F.col("__named").isNull(), "unknown_pizza")
        .when(F.col("order_time").isNull(), "null_order_time")
        .when(_is_bad_list("exclusions", "__ids"), "bad_exclusions")
        .when(_is_bad_list("extras", "__ids"), "bad_extras")
    )
    return rows.select(
        "order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def validate_deliveries(
    runner_orders: DataFrame, runners: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Courier rows failing a check, with the first failed check as ``reason``."""
    known = runners.select(F.col("runner_id").alias("__rid"), F.lit(True).alias("__known")).distinct()
    placed = customer_orders.groupBy(F.col("order_id").alias("__oid")).agg(F.min("order_time").alias("__t0"))
    rows = runner_orders.join(known, F.col("runner_id") == F.col("__rid"), "left").join(
        placed, F.col("order_id") == F.col("__oid"), "left"
    )
    delivered = is_delivered("cancellation")
    pickup = parse_pickup("pickup_time")
    reason = (
        F.when(F.col("runner_id").isNull(), "null_runner")
        .when(F.col("__known").isNull(), "unknown_runner")
        .when(delivered & pickup.isNull(), "bad_pickup")
        .when(delivered & ~starts_with_digit("distance"), "bad_distance")
        .when(delivered & ~starts_with_digit("duration"), "bad_duration")
        .when(delivered & F.coalesce(pickup < F.col("__t0"), F.lit(False)), "pickup_before_order")
    )
    return rows.select(
        "order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def _classify(c: str, unreadable) -> F.Column:
    v = F.col(c)
    return (
        F.when(v.isNull(), "null")
        .when(F.lower(strip(v)) == "null", "null_text")
        .when(strip(v) == "", "blank")
        .when(unreadable, "unreadable")
        .otherwise("ok")
    )


def _profile(df: DataFrame, table: str, checks: dict[str, F.Column]) -> DataFrame:
    classes = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), _classify(c, u).alias("class")) for c, u in checks.items()])
    )
    return (
        df.select(classes.alias("x"))
        .groupBy("x.column_name", "x.class")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "class", "rows")
    )


def data_quality_profile(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Rows per missing-value spelling and unreadable value, per raw text column."""

    def bad_list(c: str):
        return F.exists(id_pieces(c), lambda p: (p != "") & ~p.rlike(DIGITS))

    items = _profile(customer_orders, "customer_orders", {"exclusions": bad_list("exclusions"), "extras": bad_list("extras")})
    runs = _profile(
        runner_orders,
        "runner_orders",
        {
            "pickup_time": parse_pickup("pickup_time").isNull(),
            "distance": ~starts_with_digit("distance"),
            "duration": ~starts_with_digit("duration"),
            "cancellation": F.lit(False),
        },
    )
    return items.unionByName(runs)


# ---------------------------------------------------------------- jobs


def validate_order_items_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quarantine failing pizza rows in table ``customer_orders_quarantine``."""
    t = Tables(spark, root)
    failed = validate_order_items(t.customer_orders, t.pizza_names, t.pizza_toppings)
    return store_table(failed, "customer_orders_quarantine", root, store)


def validate_deliveries_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Quarantine failing courier rows in table ``runner_orders_quarantine``."""
    t = Tables(spark, root)
    failed = validate_deliveries(t.runner_orders, t.runners, t.customer_orders)
    return store_table(failed, "runner_orders_quarantine", root, store)


def data_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return data_quality_profile(t.customer_orders, t.runner_orders)
