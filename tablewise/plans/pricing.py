"""Revenue and income of delivered pizzas.

Money is summed exactly (integers and two-place decimals) and only turned
into text at the end, as ``'$ '`` followed by plain digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import (
    leading_int,
    money_text,
    parse_ids,
    revenue_base,
)
from tablewise.plans.cleaning import clean_deliveries, clean_order_lists
from tablewise.plans.orders import delivered_items
from tablewise.functions.sqltext import CLEAN_RUNS, DELIVERED_PAIRS, missing
from tablewise.sources.readers import Tables

# Courier pay per kilometre of a delivery.
PAY_PER_KM = "0.30"
# The topping whose presence at either end of the extras list costs more.
CHEESE_ID = 4
# Prices of the two classic pizza types.
CLASSIC_PRICE = {1: 12, 2: 10}


def base_revenue(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered revenue at 12 for type 1 and 10 for any other type."""
    items = delivered_items(customer_orders, runner_orders)
    return items.agg(money_text(F.sum(revenue_base() * F.col("runs")).cast("long")).alias("total_revenue"))


def revenue_with_extras(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered revenue with a flat extras surcharge, higher when cheese ends the list.

    Type 1 earns 12, 13 with extras, or 14 when the first or last extra is
    cheese; type 2 earns 10, 11 or 12.  Other types earn nothing here.
    """
    items = delivered_items(clean_order_lists(customer_orders), runner_orders)
    first = F.coalesce(leading_int(F.substring_index("extras", ",", 1)), F.lit(0))
    last = F.coalesce(leading_int(F.substring_index("extras", ",", -1)), F.lit(0))
    surcharge = (
        F.when(F.col("extras") == "", 0)
        .when((first == CHEESE_ID) | (last == CHEESE_ID), 2)
        .otherwise(1)
    )
    base = F.when(F.col("pizza_id") == 1, CLASSIC_PRICE[1]).when(F.col("pizza_id") == 2, CLASSIC_PRICE[2])
    return items.agg(money_text(F.sum((base + surcharge) * F.col("runs")).cast("long")).alias("total_revenue"))


def revenue_per_extra(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered revenue of the classic types plus 1 per listed extra id."""
    items = delivered_items(customer_orders, runner_orders)
    extras = F.size(F.coalesce(parse_ids("extras"), F.array().cast("array<int>")))
    base = F.when(F.col("pizza_id") == 1, CLASSIC_PRICE[1]).when(F.col("pizza_id") == 2, CLASSIC_PRICE[2])
    return items.agg(money_text(F.sum((base + extras) * F.col("runs")).cast("long")).alias("total_revenue"))


def net_income(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered revenue less courier pay per kilometre, as two-decimal money text.

    Each delivered order is billed first; the bill then meets every courier
    row of its order, each paying for its own distance.
    """
    bills = (
        delivered_items(customer_orders, runner_orders)
        .groupBy("order_id")
        .agg(F.sum(revenue_base() * F.col("runs")).cast("long").alias("bill"))
    )
    runs = clean_deliveries(runner_orders).select("order_id", "distance")
    combined = bills.join(runs, "order_id")
    pay = F.col("distance") * F.lit(PAY_PER_KM).cast("decimal(3,2)")
    net = F.sum("bill").cast("decimal(30,2)") - F.coalesce(F.sum(pay), F.lit(0))
    text = F.concat(F.lit("$ "), F.round(net, 2).cast("decimal(38,2)").cast("string"))
    return combined.agg(text.alias("net_income"))


# ---------------------------------------------------------------- jobs


def base_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return base_revenue(t.customer_orders, t.runner_orders)


def revenue_with_extras_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_with_extras(t.customer_orders, t.runner_orders)


def revenue_per_extra_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_per_extra(t.customer_orders, t.runner_orders)


def net_income_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return net_income(t.customer_orders, t.runner_orders)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).

BASE_REVENUE_SQL = f"""
WITH {DELIVERED_PAIRS}
SELECT '$ ' || CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS VARCHAR) AS total_revenue
FROM delivered_pairs
"""

REVENUE_WITH_EXTRAS_SQL = f"""
WITH {DELIVERED_PAIRS},
p AS (SELECT pizza_id, CASE WHEN {missing('extras')} THEN '' ELSE extras END AS x FROM delivered_pairs),
q AS (
  SELECT pizza_id, x,
    coalesce(TRY_CAST(regexp_extract(trim(split_part(x, ',', 1)), '^([0-9]+)', 1) AS INTEGER), 0) AS f,
    coalesce(TRY_CAST(regexp_extract(trim(string_split(x, ',')[-1]), '^([0-9]+)', 1) AS INTEGER), 0) AS l
  FROM p
)
SELECT '$ ' || CAST(sum(
  CASE WHEN pizza_id = 1 THEN CASE WHEN x = '' THEN 12 WHEN f = 4 OR l = 4 THEN 14 ELSE 13 END
       WHEN pizza_id = 2 THEN CASE WHEN x = '' THEN 10 WHEN f = 4 OR l = 4 THEN 12 ELSE 11 END END
) AS VARCHAR) AS total_revenue
FROM q
"""

REVENUE_PER_EXTRA_SQL = f"""
WITH {DELIVERED_PAIRS},
p AS (SELECT row_number() OVER () AS pid, pizza_id, extras FROM delivered_pairs),
n AS (
  SELECT pid, count(*) AS k FROM (
    SELECT pid, trim(unnest(string_split(extras, ','))) AS piece FROM p WHERE extras IS NOT NULL
  ) WHERE regexp_matches(piece, '^[0-9]+$') AND TRY_CAST(piece AS INTEGER) IS NOT NULL GROUP BY pid
)
SELECT '$ ' || CAST(sum(CASE WHEN pizza_id = 1 THEN 12 WHEN pizza_id = 2 THEN 10 END + coalesce(n.k, 0)) AS VARCHAR)
  AS total_revenue
FROM p LEFT JOIN n ON p.pid = n.pid
"""

NET_INCOME_SQL = f"""
WITH {DELIVERED_PAIRS}, {CLEAN_RUNS},
bills AS (
  SELECT order_id, sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS bill FROM delivered_pairs GROUP BY order_id
),
comb AS (SELECT b.bill, r.distance FROM bills b JOIN clean_runs r ON b.order_id = r.order_id),
net AS (
  SELECT CAST(sum(bill) AS DECIMAL(38,4)) - coalesce(sum(distance * CAST(0.30 AS DECIMAL(3,2))), 0) AS v
  FROM comb
)
SELECT '$ ' || CAST(CAST(round(v, 2) AS DECIMAL(38,2)) AS VARCHAR) AS net_income FROM net
"""
