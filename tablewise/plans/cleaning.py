"""Cleaning jobs for the raw delivery feeds.

Raw pizza rows spell "nothing" four ways and courier rows carry units inside
their numbers.  These jobs normalise both once, as single projections that
need no shuffle, so every analysis downstream reads one meaning per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import (
    blank_if_missing,
    parse_distance,
    parse_duration,
    parse_pickup,
)
from tablewise.operators.relational import explode_id_list, number_rows
from tablewise.functions.sqltext import CLEAN_ITEMS, CLEAN_RUNS, id_rows
from tablewise.sources.readers import Tables
from tablewise.sources.store import store_table

ITEM_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]


def clean_order_lists(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows with both topping lists '' when missing, else unchanged."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        blank_if_missing("exclusions").alias("exclusions"),
        blank_if_missing("extras").alias("extras"),
        "order_time",
    )


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Cleaned pizza rows numbered 1..N by ``record_id``.

    The numbering follows the cleaned columns in order, NULLs first, so a
    rerun on the same rows gives the same numbers.
    """
    numbered = number_rows(clean_order_lists(customer_orders), ITEM_COLUMNS, "record_id")
    return numbered.select("record_id", *ITEM_COLUMNS)


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Courier rows with typed pickup, distance (km) and duration (minutes).

    Missing pickups are NULL, missing distances and durations are 0, and a
    missing cancellation becomes '' so that delivered means ``cancellation = ''``.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        parse_pickup("pickup_time").alias("pickup_time"),
        parse_distance("distance").alias("distance"),
        parse_duration("duration").alias("duration"),
        blank_if_missing("cancellation").alias("cancellation"),
    )


def delivered_runs(runner_orders: DataFrame) -> DataFrame:
    """Cleaned courier rows of delivered orders."""
    return clean_deliveries(runner_orders).where(F.col("cancellation") == "")


def normalize_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """One row per recipe row and topping id in its list, repeats kept."""
    exploded = explode_id_list(pizza_recipes, "toppings", "standard_toppings")
    return exploded.select("pizza_id", "standard_toppings")


def explode_item_toppings(customer_orders: DataFrame) -> DataFrame:
    """One row per numbered pizza row and listed exclusion or extra id.

    ``position`` is the 1-based index of the piece in its list, counting the
    blank and junk pieces that were dropped.
    """
    items = clean_order_items(customer_orders).select("record_id", "order_id", "exclusions", "extras")
    tagged = items.select(
        "record_id",
        "order_id",
        F.explode(
            F.array(
                F.struct(F.lit("exclusion").alias("kind"), F.col("exclusions").alias("ids")),
                F.struct(F.lit("extra").alias("kind"), F.col("extras").alias("ids")),
            )
        ).alias("l"),
    ).select("record_id", "order_id", "l.kind", "l.ids")
    exploded = explode_id_list(tagged, "ids", "topping_id", "position")
    return exploded.select("record_id", "order_id", "kind", "position", "topping_id")


# ---------------------------------------------------------------- jobs


def clean_order_items_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean and number the raw pizza rows, store them and return the stored table."""
    cleaned = clean_order_items(Tables(spark, root).customer_orders)
    return store_table(cleaned, "customer_orders_clean", root, store)


def clean_deliveries_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean and type the raw courier rows, store them and return the stored table."""
    cleaned = clean_deliveries(Tables(spark, root).runner_orders)
    return store_table(cleaned, "runner_orders_clean", root, store)


def normalize_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_recipes(Tables(spark, root).pizza_recipes)


def explode_item_toppings_job(spark: SparkSession, root: str) -> DataFrame:
    return explode_item_toppings(Tables(spark, root).customer_orders)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).

_ITEM_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ITEM_COLUMNS)

CLEAN_ORDER_ITEMS_SQL = f"""
WITH {CLEAN_ITEMS}
SELECT CAST(row_number() OVER (ORDER BY {_ITEM_ORDER}) AS BIGINT) AS record_id,
  order_id, customer_id, pizza_id, exclusions, extras, order_time
FROM clean_items
"""

CLEAN_DELIVERIES_SQL = f"""
WITH {CLEAN_RUNS}
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM clean_runs
"""

NORMALIZE_RECIPES_SQL = f"""
SELECT pizza_id, id AS standard_toppings FROM {id_rows('pizza_recipes', 'toppings', 'pizza_id')}
"""

EXPLODE_ITEM_TOPPINGS_SQL = f"""
WITH {CLEAN_ITEMS},
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY {_ITEM_ORDER}) AS BIGINT) AS record_id, * FROM clean_items
)
SELECT record_id, order_id, 'exclusion' AS kind, CAST(pos AS INTEGER) AS position, id AS topping_id
FROM {id_rows('numbered', 'exclusions', 'record_id, order_id')}
UNION ALL
SELECT record_id, order_id, 'extra' AS kind, CAST(pos AS INTEGER) AS position, id AS topping_id
FROM {id_rows('numbered', 'extras', 'record_id, order_id')}
"""
