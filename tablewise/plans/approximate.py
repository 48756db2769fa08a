"""Approximate counts, quantiles and samples over the delivery feeds.

Quantile summaries per courier and a seeded hash coin per order trade exactness
for one pass with mergeable partial results, so a courier holding a large share
of all rows still sends only one small summary per task across the network.
Distinct customers are counted over (day, customer) pairs, which partial
aggregation already shrinks to one row per pair and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.relational import explode_id_list
from tablewise.plans.cleaning import clean_deliveries
from tablewise.sources.readers import Tables

# Quantile summaries keep rank errors under 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Share of all extras a topping needs to be reported.
TOP_EXTRA_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_daily_unique_customers(customer_orders: DataFrame) -> DataFrame:
    """Distinct customers per order day, counted over the distinct (day, customer) pairs."""
    pairs = (
        customer_orders.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
        .select(F.to_date("order_time").alias("order_day"), "customer_id")
        .distinct()
    )
    return pairs.groupBy("order_day").agg(F.count("*").alias("approx_customers"))


def approx_duration_quantiles(runner_orders: DataFrame) -> DataFrame:
    """Exact run count and approximate median and 90th percentile duration per courier.

    The percentiles are durations that occur among the courier's runs.
    """
    runs = clean_deliveries(runner_orders).where(
        (F.col("cancellation") == "") & (F.col("duration") > 0) & F.col("runner_id").isNotNull()
    )
    agg = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "runner_id",
        "runs",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def approx_top_extras(customer_orders: DataFrame, share: float = TOP_EXTRA_SHARE) -> DataFrame:
    """Extra toppings making up at least ``share`` of all extras, with their counts.

    Topping ids are few, so the per-id counts are exact: partial counts per
    task are merged after a shuffle of one row per id and task, which is
    cheaper than any sketch and well inside the allowed error.  The total is a
    single-row aggregate joined to every id.
    """
    ids = explode_id_list(customer_orders.select("extras"), "extras")
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count").alias("__n")).withColumn("__k", F.lit(1))
    joined = counts.withColumn("__k", F.lit(1)).join(F.broadcast(total), "__k")
    return joined.where(F.col("approx_count") >= F.col("__n") * share).select("topping_id", "approx_count")


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``seed``, spread evenly over keys."""
    h = F.xxhash64(F.lit(seed), key)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def sample_orders_by_day(
    customer_orders: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """All rows of a random sample of whole orders, each kept with probability ``fraction``.

    The coin of an order is a seeded hash of its id, so every row of an order
    gets the same coin without a shuffle, the sample is the same for the same
    seed and input, and each day's share of kept orders follows a binomial
    law.  Orders with no order time are left out.
    """
    kept = customer_orders.where(seeded_uniform("order_id", seed) < fraction)
    timed = kept.where(F.col("order_time").isNotNull()).select("order_id").distinct()
    return kept.join(timed, "order_id", "left_semi").select(*customer_orders.columns)


# ---------------------------------------------------------------- jobs


def approx_daily_unique_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_unique_customers(Tables(spark, root).customer_orders)


def approx_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_duration_quantiles(Tables(spark, root).runner_orders)


def approx_top_extras_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_extras(Tables(spark, root).customer_orders)


def sample_orders_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_orders_by_day(Tables(spark, root).customer_orders)
