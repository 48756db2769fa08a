"""The delivered-order report, stored ratings and the report refresh job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import round_ratio, speed_kmh, whole_seconds
from tablewise.plans.cleaning import (
    clean_deliveries,
    clean_order_items,
    clean_order_lists,
)
from tablewise.functions.sqltext import CLEAN_ITEMS, CLEAN_RUNS, SPEED_E12, rounded
from tablewise.sources import schemas
from tablewise.sources.readers import Tables
from tablewise.sources.store import store_table

REPORT_COLUMNS = [
    "order_id",
    "customer_id",
    "runner_id",
    "rating",
    "order_time",
    "pickup_time",
    "time_diff",
    "duration",
    "avg_speed",
    "no_of_pizzas",
]


def delivery_report_from_clean(items: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """One wide row per delivered order, from already cleaned pizza and courier rows.

    The report is defined over pairs of a pizza row and a delivered run of
    its order, grouped by (order, customer, order time).  Both sides are
    summarised per order first: pizza rows per group, delivered runs per
    order (their count and mean speed).  The pair count of a group is then
    the product of its pizza count and its order's run count, and the mean
    speed over pairs equals the mean over runs, so no pair is ever formed.
    Each group then meets every courier row and every rating of its order,
    which is the shape of the report itself.
    """
    delivered = runs.where(F.col("cancellation") == "").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__runs"),
        F.avg(speed_kmh("distance", "duration")).alias("__speed"),
    )
    groups = items.groupBy("order_id", "customer_id", "order_time").agg(F.count("pizza_id").alias("__pizzas"))
    groups = groups.join(delivered, "order_id").select(
        "order_id",
        "customer_id",
        "order_time",
        (F.col("__pizzas") * F.col("__runs")).alias("no_of_pizzas"),
        F.round(F.col("__speed"), 2).cast("double").alias("avg_speed"),
    )
    with_runs = groups.join(runs.select("order_id", "runner_id", "pickup_time", "duration"), "order_id")
    rated = with_runs.join(ratings.select("order_id", "rating"), "order_id", "left")
    secs = whole_seconds("order_time", "pickup_time")
    return rated.select(
        "order_id",
        "customer_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        round_ratio(secs, F.lit(60)).alias("time_diff"),
        "duration",
        "avg_speed",
        "no_of_pizzas",
    )


def delivery_report(customer_orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """The delivered-order report straight from the raw feeds."""
    return delivery_report_from_clean(
        clean_order_lists(customer_orders), clean_deliveries(runner_orders), ratings
    )


def order_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings in their declared schema; every row kept, out-of-range scores too."""
    return ratings.to(schemas.RATINGS)


# ---------------------------------------------------------------- jobs


def delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivery_report(t.customer_orders, t.runner_orders, t.ratings)


def store_order_ratings_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the ratings as table ``ratings`` and return them read back from storage."""
    return store_table(order_ratings(Tables(spark, root).ratings), "ratings", root, store)


def refresh_delivery_reports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean both feeds, store them, then build and store the delivered-order report.

    Every step publishes a new version only when it is complete, so a job
    stopped at any point leaves the last good tables in place, and started
    again ends with the same three tables as one uninterrupted run.
    """
    t = Tables(spark, root)
    items = store_table(clean_order_items(t.customer_orders), "customer_orders_clean", root, store)
    runs = store_table(clean_deliveries(t.runner_orders), "runner_orders_clean", root, store)
    report = delivery_report_from_clean(items, runs, t.ratings)
    return store_table(report, "delivery_report", root, store).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# The same result stated as plain SQL over the raw tables (DuckDB dialect),
# forming the pizza-and-run pairs literally.

DELIVERY_REPORT_SQL = f"""
WITH {CLEAN_ITEMS}, {CLEAN_RUNS},
pairs AS (
  SELECT c.order_id, c.customer_id, c.order_time, c.pizza_id, r.distance, r.duration
  FROM clean_items c JOIN clean_runs r ON c.order_id = r.order_id WHERE r.cancellation = ''
),
g AS (
  SELECT order_id, customer_id, order_time, count(pizza_id) AS no_of_pizzas,
    {rounded(f'sum({SPEED_E12})', f'count({SPEED_E12}) * 1000000000000')} AS avg_speed
  FROM pairs GROUP BY order_id, customer_id, order_time
)
SELECT g.order_id, g.customer_id, r.runner_id, t.rating, g.order_time, r.pickup_time,
  {rounded("date_diff('second', g.order_time, r.pickup_time)", '60')} AS time_diff,
  r.duration, g.avg_speed, CAST(g.no_of_pizzas AS BIGINT) AS no_of_pizzas
FROM g JOIN clean_runs r ON g.order_id = r.order_id
LEFT JOIN ratings t ON t.order_id = g.order_id
"""

# The refresh job returns the stored report: the same rows as the report itself.
REFRESH_DELIVERY_REPORTS_SQL = DELIVERY_REPORT_SQL

STORE_ORDER_RATINGS_SQL = "SELECT order_id, rating, comments FROM ratings"
