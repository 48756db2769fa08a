"""Order-volume analyses over pizza rows and courier runs.

Several results count *pairs*: a pizza row with a delivered courier row of
the same order.  Pairs are never built one by one.  Courier rows are first
counted per order, and each pizza row carries that count as its weight, so
every join here is many-to-one and a busy order or customer never multiplies
rows.  Customer-level results rely on partial aggregation, which keeps a
customer holding a large share of all rows from landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import (
    is_delivered,
    revenue_base,
    weekday_name,
)
from tablewise.operators.relational import top_one
from tablewise.plans.cleaning import clean_deliveries, clean_order_lists
from tablewise.functions.sqltext import CLEAN_ITEMS, CLEAN_RUNS, DELIVERED_PAIRS, missing
from tablewise.sources.readers import Tables


def delivered_items(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Pizza rows of delivered orders, each weighted by its order's delivered courier rows.

    ``runs`` is the number of delivered courier rows of the row's order (a
    repeated courier row counts twice, as the raw feed states it), so summing
    ``runs`` counts pizza-and-run pairs without forming them.
    """
    runs = (
        runner_orders.where(is_delivered("cancellation"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    return customer_orders.join(runs, "order_id")


def order_status(runner_orders: DataFrame) -> DataFrame:
    """One row per order with courier rows: whether any of them was delivered."""
    return runner_orders.groupBy("order_id").agg(F.max(is_delivered("cancellation")).alias("delivered"))


def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered, cancelled orders included."""
    return customer_orders.agg(F.count("order_id").alias("pizzas_ordered"))


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return customer_orders.agg(F.count_distinct("order_id").alias("unique_customers_orders"))


def deliveries_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Delivered runs per courier."""
    return (
        runner_orders.where(is_delivered("cancellation"))
        .groupBy("runner_id")
        .agg(F.count("runner_id").alias("successful_orders"))
    )


def delivered_by_type(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza type."""
    counts = (
        delivered_items(customer_orders, runner_orders)
        .where(F.col("pizza_id").isNotNull())
        .groupBy("pizza_id")
        .agg(F.sum("runs").alias("pizzas_delivered"))
    )
    return counts.join(pizza_names, "pizza_id", "left").select("pizza_id", "pizza_name", "pizzas_delivered")


def ordered_by_customer_type(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and type, delivered or not."""
    counts = (
        customer_orders.where(F.col("pizza_id").isNotNull())
        .groupBy("customer_id", "pizza_id")
        .agg(F.count(F.lit(1)).alias("pizzas_ordered"))
    )
    return counts.join(pizza_names, "pizza_id", "left").select(
        "customer_id", "pizza_id", "pizza_name", "pizzas_ordered"
    )


def largest_delivery(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """The delivered order with the most pizzas; ties go to the lowest order id."""
    counts = (
        delivered_items(customer_orders, runner_orders)
        .where(F.col("pizza_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("runs").alias("pizzas_delivered"))
    )
    return top_one(counts, "pizzas_delivered", ["order_id"])


def _weighted_count(test: Column) -> Column:
    """Pairs passing ``test``: the sum of ``runs`` over pizza rows passing it."""
    return F.coalesce(F.sum(F.when(test, F.col("runs"))), F.lit(0)).cast("long")


def change_counts(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas per customer by the two list tests.

    A pair counts as "changed" when either cleaned list is empty and as
    "unchanged" when both are filled; the names are historical and the two
    columns always add up to the customer's delivered pairs.
    """
    items = delivered_items(clean_order_lists(customer_orders), runner_orders)
    either_empty = (F.col("exclusions") == "") | (F.col("extras") == "")
    return items.groupBy("customer_id").agg(
        _weighted_count(either_empty).alias("no_of_changed_pizzas"),
        _weighted_count(~either_empty).alias("no_of_unchanged_pizzas"),
    )


def both_changes_count(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    items = delivered_items(clean_order_lists(customer_orders), runner_orders)
    both = F.col("pizza_id").isNotNull() & (F.col("exclusions") != "") & (F.col("extras") != "")
    return items.agg(_weighted_count(both).alias("pizzas_with_exclusions_and_extras"))


def volume_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows per hour of the day ordered."""
    return customer_orders.groupBy(F.hour("order_time").alias("hours")).agg(
        F.count(F.lit(1)).alias("pizzas_ordered")
    )


def volume_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows per weekday name."""
    return customer_orders.groupBy(weekday_name("order_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def volume_by_weekday_hour(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows and distinct orders per weekday and hour: a weekly demand grid."""
    timed = customer_orders.where(F.col("order_time").isNotNull())
    return timed.groupBy(
        weekday_name("order_time").alias("day"), F.hour("order_time").alias("hours")
    ).agg(F.count(F.lit(1)).alias("pizzas_ordered"), F.count_distinct("order_id").alias("orders"))


def orphan_records(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Orders present in only one of the two feeds, with their row counts.

    Both feeds are counted per order first; the union of those counts is
    grouped once, so the check is one shuffle of pre-aggregated rows.
    """
    items = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "side", F.lit("no_run")
    )
    runs = runner_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "side", F.lit("no_items")
    )
    both = items.unionByName(runs)
    return (
        both.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("__sides"), F.first("side").alias("side"), F.first("rows").alias("rows"))
        .where(F.col("__sides") == 1)
        .select("order_id", "side", "rows")
    )


def _order_facts(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per order with pizza rows: time, size, revenue and courier outcome."""
    items = customer_orders.groupBy("order_id").agg(
        F.min("order_time").alias("first_time"),
        F.count(F.lit(1)).alias("pizzas"),
        F.sum(revenue_base()).cast("long").alias("revenue"),
    )
    runs = clean_deliveries(runner_orders).groupBy("order_id").agg(
        F.max(F.col("cancellation") == "").alias("delivered"),
        F.max(F.when(F.col("cancellation") == "", F.col("distance"))).alias("km"),
    )
    facts = items.join(runs, "order_id", "left")
    return facts.select(
        "order_id",
        "first_time",
        "pizzas",
        "revenue",
        F.coalesce("delivered", F.lit(False)).alias("delivered"),
        F.col("delivered").isNotNull().alias("has_runs"),
        "km",
    )


def daily_delivery_kpis(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per day of ordering: orders, pizzas, deliveries, cancellations, revenue and km."""
    facts = _order_facts(customer_orders, runner_orders).where(F.col("first_time").isNotNull())
    delivered = F.col("delivered")
    return facts.groupBy(F.to_date("first_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("long").alias("pizzas"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("has_runs") & ~delivered).alias("cancelled_orders"),
        F.sum(F.when(delivered, F.col("revenue")).otherwise(0)).cast("long").alias("revenue"),
        F.coalesce(
            F.sum(F.when(delivered, F.col("km"))), F.lit(0)
        ).cast("decimal(20,2)").alias("km"),
    )


def customer_delivery_summary(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivery customer: orders, pizzas, outcomes, revenue and span.

    Pizza rows are first added up by order, so that orders can be counted as rows.
    """
    per_order = (
        customer_orders.where(F.col("customer_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(
            F.count("*").alias("pizzas"),
            F.sum(revenue_base()).alias("revenue"),
            F.min("order_time").alias("first_time"),
            F.max("order_time").alias("last_time"),
        )
        .join(order_status(runner_orders), "order_id", "left")
    )
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return per_order.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("pizzas").alias("pizzas"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(~F.col("delivered")).alias("cancelled_orders"),
        F.sum(F.when(delivered, F.col("revenue")).otherwise(0)).cast("long").alias("revenue"),
        F.min("first_time").alias("first_order"),
        F.max("last_time").alias("last_order"),
    )



# Orders more than this far apart belong to different sessions.
SESSION_GAP_MINUTES = 60


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col(ts))


def order_sessions(per_order: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each customer's orders, split where the gap exceeds ``gap_minutes``.

    ``per_order`` holds one row per (customer_id, order_id) with the order's
    time and its pizza count.  Orders are cut into time buckets one gap wide:
    an order's predecessor is found within its bucket, or else is the latest
    order of the customer's previous non-empty bucket; a session start found
    the same way is carried forward.  Every window is partitioned by customer
    and bucket, or runs over one row per bucket, so a customer with a huge
    number of orders is spread over many tasks instead of one.
    """
    gap = gap_minutes * 60 * 1_000_000
    keys = ["customer_id", "__b"]
    o = per_order.withColumn("__t", _micros("order_time")).withColumn("__b", F.floor(F.col("__t") / gap))
    in_bucket = Window.partitionBy(*keys).orderBy("__t", "order_id")
    across = Window.partitionBy("customer_id").orderBy("__b")
    last_before = (
        o.groupBy(*keys)
        .agg(F.max("__t").alias("__m"))
        .select(*keys, F.lag("__m").over(across).alias("__pb"))
    )
    prev = F.coalesce(F.lag("__t").over(in_bucket), F.col("__pb"))
    flagged = o.join(last_before, keys).withColumn(
        "__s", F.when(prev.isNull() | (F.col("__t") - prev > gap), F.col("__t"))
    )
    carried = (
        flagged.groupBy(*keys)
        .agg(F.max("__s").alias("__ls"))
        .select(
            *keys,
            F.max("__ls").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"),
        )
    )
    started = flagged.withColumn(
        "__start", F.max("__s").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    ).join(carried, keys)
    session = F.coalesce(F.col("__start"), F.col("__carry"))
    return (
        started.groupBy("customer_id", session.alias("__sid"))
        .agg(
            F.min("order_time").alias("session_start"),
            F.max("order_time").alias("session_end"),
            F.count("order_id").alias("orders"),
            F.sum("pizzas").alias("pizzas"),
        )
        .drop("__sid")
    )


def orders_per_customer(customer_orders: DataFrame) -> DataFrame:
    """One row per (customer, order): earliest order time and number of pizza rows.

    Rows without a customer or an order time are left out.
    """
    rows = customer_orders.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
    return rows.groupBy("customer_id", "order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizzas")
    )


def order_times(customer_orders: DataFrame) -> DataFrame:
    """Each distinct (customer, order) with the first time known of the order, whoever's row has it."""
    pairs = customer_orders.groupBy("order_id", "customer_id").agg(F.min("order_time").alias("t"))
    first = F.min("t").over(Window.partitionBy("order_id")).alias("order_time")
    return pairs.select("customer_id", "order_id", first).where("customer_id is not null and order_time is not null")


def timed_orders(customer_orders: DataFrame) -> DataFrame:
    """One row per (customer, order): the order's first time, whoever's row has it, and the customer's pizza rows.

    Rows without a customer or an order time count for neither.
    """
    first = F.min("t").over(Window.partitionBy("order_id"))
    return (
        customer_orders.where("order_time is not null")
        .groupBy("order_id", "customer_id")
        .agg(F.min("order_time").alias("t"), F.count("*").alias("pizzas"))
        .select("customer_id", "order_id", first.alias("order_time"), "pizzas")
        .where("customer_id is not null")
    )


# ---------------------------------------------------------------- jobs


def order_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return order_sessions(timed_orders(Tables(spark, root).customer_orders))


def items_ordered_job(spark: SparkSession, root: str) -> DataFrame:
    return items_ordered(Tables(spark, root).customer_orders)


def unique_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_orders(Tables(spark, root).customer_orders)


def deliveries_by_runner_job(spark: SparkSession, root: str) -> DataFrame:
    return deliveries_by_runner(Tables(spark, root).runner_orders)


def delivered_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return delivered_by_type(t.customer_orders, t.runner_orders, t.pizza_names)


def ordered_by_customer_type_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ordered_by_customer_type(t.customer_orders, t.pizza_names)


def largest_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return largest_delivery(t.customer_orders, t.runner_orders)


def change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return change_counts(t.customer_orders, t.runner_orders)


def both_changes_count_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return both_changes_count(t.customer_orders, t.runner_orders)


def volume_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_hour(Tables(spark, root).customer_orders)


def volume_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_weekday(Tables(spark, root).customer_orders)


def volume_by_weekday_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_weekday_hour(Tables(spark, root).customer_orders)


def orphan_records_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_records(t.customer_orders, t.runner_orders)


def daily_delivery_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_delivery_kpis(t.customer_orders, t.runner_orders)


def customer_delivery_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_delivery_summary(t.customer_orders, t.runner_orders)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).


ITEMS_ORDERED_SQL = "SELECT CAST(count(order_id) AS BIGINT) AS pizzas_ordered FROM customer_orders"

UNIQUE_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS unique_customers_orders FROM customer_orders"

DELIVERIES_BY_RUNNER_SQL = f"""
SELECT runner_id, CAST(count(runner_id) AS BIGINT) AS successful_orders
FROM runner_orders WHERE {missing('cancellation')} GROUP BY runner_id
"""

DELIVERED_BY_TYPE_SQL = f"""
WITH {DELIVERED_PAIRS}
SELECT d.pizza_id, n.pizza_name, CAST(count(*) AS BIGINT) AS pizzas_delivered
FROM delivered_pairs d LEFT JOIN pizza_names n ON d.pizza_id = n.pizza_id
WHERE d.pizza_id IS NOT NULL GROUP BY d.pizza_id, n.pizza_name
"""

ORDERED_BY_CUSTOMER_TYPE_SQL = """
SELECT c.customer_id, c.pizza_id, n.pizza_name, CAST(count(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders c LEFT JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.pizza_id IS NOT NULL GROUP BY c.customer_id, c.pizza_id, n.pizza_name
"""

LARGEST_DELIVERY_SQL = f"""
WITH {DELIVERED_PAIRS}
SELECT order_id, CAST(count(*) AS BIGINT) AS pizzas_delivered FROM delivered_pairs
WHERE pizza_id IS NOT NULL GROUP BY order_id ORDER BY pizzas_delivered DESC, order_id LIMIT 1
"""

CHANGE_COUNTS_SQL = f"""
WITH {CLEAN_ITEMS}
SELECT c.customer_id,
  CAST(sum(CASE WHEN c.exclusions = '' OR c.extras = '' THEN 1 ELSE 0 END) AS BIGINT) AS no_of_changed_pizzas,
  CAST(sum(CASE WHEN c.exclusions <> '' AND c.extras <> '' THEN 1 ELSE 0 END) AS BIGINT) AS no_of_unchanged_pizzas
FROM clean_items c JOIN runner_orders r ON c.order_id = r.order_id
WHERE {missing('r.cancellation')} GROUP BY c.customer_id
"""

BOTH_CHANGES_COUNT_SQL = f"""
WITH {CLEAN_ITEMS}
SELECT CAST(count(*) AS BIGINT) AS pizzas_with_exclusions_and_extras
FROM clean_items c JOIN runner_orders r ON c.order_id = r.order_id
WHERE {missing('r.cancellation')} AND c.pizza_id IS NOT NULL AND c.exclusions <> '' AND c.extras <> ''
"""

VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hours, CAST(count(*) AS BIGINT) AS pizzas_ordered
FROM customer_orders GROUP BY 1
"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT strftime(order_time, '%A') AS day, CAST(count(*) AS BIGINT) AS orders
FROM customer_orders GROUP BY 1
"""

VOLUME_BY_WEEKDAY_HOUR_SQL = """
SELECT strftime(order_time, '%A') AS day, CAST(hour(order_time) AS INTEGER) AS hours,
  CAST(count(*) AS BIGINT) AS pizzas_ordered, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_RECORDS_SQL = """
SELECT order_id, 'no_run' AS side, CAST(count(*) AS BIGINT) AS rows FROM customer_orders
WHERE order_id NOT IN (SELECT order_id FROM runner_orders) GROUP BY order_id
UNION ALL
SELECT order_id, 'no_items' AS side, CAST(count(*) AS BIGINT) AS rows FROM runner_orders
WHERE order_id NOT IN (SELECT order_id FROM customer_orders) GROUP BY order_id
"""

DAILY_DELIVERY_KPIS_SQL = f"""
WITH {CLEAN_RUNS},
o AS (SELECT order_id, min(order_time) AS t, count(*) AS pizzas,
        sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS revenue
      FROM customer_orders GROUP BY order_id),
r AS (SELECT order_id, bool_or(cancellation = '') AS delivered,
        max(CASE WHEN cancellation = '' THEN distance END) AS km
      FROM clean_runs GROUP BY order_id)
SELECT CAST(o.t AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(o.pizzas) AS BIGINT) AS pizzas,
  CAST(count(*) FILTER (WHERE r.delivered) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE r.order_id IS NOT NULL AND NOT r.delivered) AS BIGINT) AS cancelled_orders,
  CAST(coalesce(sum(o.revenue) FILTER (WHERE r.delivered), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(r.km) FILTER (WHERE r.delivered), 0) AS DECIMAL(20,2)) AS km
FROM o LEFT JOIN r ON o.order_id = r.order_id
WHERE o.t IS NOT NULL GROUP BY 1
"""

CUSTOMER_DELIVERY_SUMMARY_SQL = f"""
WITH s AS (SELECT order_id, bool_or({missing('cancellation')}) AS delivered FROM runner_orders GROUP BY order_id)
SELECT c.customer_id, CAST(count(DISTINCT c.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS pizzas,
  CAST(count(DISTINCT c.order_id) FILTER (WHERE s.delivered) AS BIGINT) AS delivered_orders,
  CAST(count(DISTINCT c.order_id) FILTER (WHERE NOT s.delivered) AS BIGINT) AS cancelled_orders,
  CAST(coalesce(sum(CASE WHEN c.pizza_id = 1 THEN 12 ELSE 10 END) FILTER (WHERE s.delivered), 0) AS BIGINT) AS revenue,
  min(c.order_time) AS first_order, max(c.order_time) AS last_order
FROM customer_orders c LEFT JOIN s ON c.order_id = s.order_id
WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id
"""

ORDER_SESSIONS_SQL = """
WITH t AS (SELECT order_id, min(order_time) AS placed FROM customer_orders GROUP BY order_id),
o AS (
  SELECT customer_id, order_id, placed, count(*) AS pizzas FROM customer_orders JOIN t USING (order_id)
  WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT *, placed - lag(placed) OVER (PARTITION BY customer_id ORDER BY placed, order_id) <= INTERVAL 60 MINUTE AS same FROM o
),
s AS (
  SELECT *, count(*) FILTER (same IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY placed, order_id ROWS UNBOUNDED PRECEDING) AS nr
  FROM f
)
SELECT customer_id, min(placed) AS session_start, max(placed) AS session_end, count(*) AS orders, CAST(sum(pizzas) AS BIGINT) AS pizzas
FROM s GROUP BY customer_id, nr
"""
