"""Courier and customer-experience analyses over cleaned courier rows.

Means are rounded half up from exact sums and counts (see
``tablewise.functions.columns.round_ratio``), never from rounded doubles,
so results do not depend on summation order across partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import (
    is_delivered,
    is_missing,
    round_decimal_mean,
    round_ratio,
    speed_kmh,
    whole_seconds,
    strip,
)
from tablewise.llm.common import staged_by
from tablewise.plans.cleaning import clean_deliveries, delivered_runs
from tablewise.functions.sqltext import CLEAN_RUNS, SPEED_E12, missing, rounded
from tablewise.sources.readers import Tables
from tablewise.sources.store import cut_lineage

SIGNUP_ANCHOR = dt.date(2021, 1, 1)
# Trips further than this many standard deviations from a courier's mean
# speed are dropped, pass after pass, by the robust speed estimate.
CLIP_SIGMAS = 3.0
# Means and deviations of doubles are off by less than this; equal speeds must all stay.
ROUNDING = 1e-9


def weekly_signups(runners: DataFrame, anchor: dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Courier sign-ups per seven-day period counted from ``anchor`` (week 1)."""
    week = (F.floor(F.datediff("registration_date", F.lit(anchor)) / 7) + 1).cast("int")
    return runners.groupBy(week.alias("week")).agg(F.count("runner_id").alias("runners_signed_up"))


def _items_per_time(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows counted per (order, order time): the weight each run is paired with."""
    return customer_orders.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("k"))


def avg_pickup_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier over delivered pizza rows.

    Each delivered run meets its order's pizza rows counted per order time,
    so the mean over pizza-and-run pairs is formed without the pairs.
    """
    pairs = _items_per_time(customer_orders).join(delivered_runs(runner_orders), "order_id")
    secs = whole_seconds("order_time", "pickup_time")
    agg = pairs.groupBy("runner_id").agg(
        F.sum(secs * F.col("k")).alias("s"), F.sum(F.when(secs.isNotNull(), F.col("k"))).alias("n")
    )
    return agg.select("runner_id", round_ratio("s", F.col("n") * 60).alias("avg_time"))


def prep_time_by_order_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes by the number of pizzas in the delivered order.

    Pairs are grouped by order and elapsed time; delivered runs without any
    pizza rows fall into one group of size 0 with no time.
    """
    runs = delivered_runs(runner_orders).alias("r")
    items = _items_per_time(customer_orders).alias("c")
    pairs = runs.join(items, F.col("r.order_id") == F.col("c.order_id"), "left")
    secs = whole_seconds(F.col("c.order_time"), F.col("r.pickup_time"))
    groups = pairs.groupBy(F.col("c.order_id").alias("order_id"), secs.alias("secs")).agg(
        F.coalesce(F.sum("c.k"), F.lit(0)).cast("long").alias("pizza_count")
    )
    agg = groups.groupBy("pizza_count").agg(F.sum("secs").alias("s"), F.count("secs").alias("n"))
    return agg.select("pizza_count", round_ratio("s", F.col("n") * 60).alias("avg_time"))


def avg_distance_by_customer(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer over delivered pizza rows.

    Runs meet their order's pizza rows counted per customer; a run whose
    order has no pizza rows counts once, under no customer.
    """
    runs = delivered_runs(runner_orders)
    per_customer = customer_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("k"))
    pairs = runs.join(per_customer, "order_id", "left").withColumn("k", F.coalesce("k", F.lit(1)))
    agg = pairs.groupBy("customer_id").agg(
        F.sum(F.col("distance") * F.col("k")).alias("s"),
        F.sum(F.when(F.col("distance").isNotNull(), F.col("k"))).alias("n"),
    )
    return agg.select("customer_id", round_decimal_mean("s", "n").alias("avg_distance"))


def delivery_time_range(runner_orders: DataFrame) -> DataFrame:
    """Longest and shortest non-zero duration and their gap, in minutes."""
    runs = clean_deliveries(runner_orders).where(F.col("duration") != 0)
    return runs.agg(
        F.max("duration").alias("max_delivery_time"),
        F.min("duration").alias("min_delivery_time"),
        (F.max("duration") - F.min("duration")).alias("time_diff"),
    )


def _mean_rounded(c, places: int = 2):
    return F.round(F.avg(c), places).cast("double")


def delivery_speed(runner_orders: DataFrame) -> DataFrame:
    """Average km/h per courier and order, over runs with a distance."""
    runs = clean_deliveries(runner_orders).where(F.coalesce(F.col("distance") != 0, F.lit(True)))
    return runs.groupBy("runner_id", "order_id").agg(
        _mean_rounded(speed_kmh("distance", "duration")).alias("avg_speed")
    )


def delivery_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Delivered share of each courier's rows, in percent of a 4-place ratio."""
    agg = runner_orders.groupBy("runner_id").agg(
        F.count_if(is_delivered("cancellation")).alias("d"), F.count(F.lit(1)).alias("n")
    )
    ratio = F.round(F.col("d").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)"), 4)
    return agg.select("runner_id", (ratio * 100).cast("double").alias("success_delivery_per"))


def cancellation_breakdown(runner_orders: DataFrame) -> DataFrame:
    """Cancelled runs per courier and reason (trimmed, lower case)."""
    cancelled = runner_orders.where(~is_missing("cancellation"))
    return cancelled.groupBy(
        "runner_id", F.lower(strip("cancellation")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("cancelled_runs"))


def runner_first_delivery(runners: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Days from each courier's registration to their first delivered pickup."""
    first = delivered_runs(runner_orders).groupBy("runner_id").agg(
        F.min("pickup_time").alias("first_pickup")
    )
    joined = runners.join(first, "runner_id", "left")
    return joined.select(
        "runner_id",
        "registration_date",
        "first_pickup",
        F.datediff(F.to_date("first_pickup"), F.col("registration_date")).alias("days_to_first"),
    )


def rating_distribution(ratings: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Ratings per courier and score; unmatched ratings fall under a NULL courier."""
    runs = runner_orders.where(is_delivered("cancellation")).select("order_id", "runner_id")
    pairs = ratings.join(runs, "order_id", "left")
    return pairs.groupBy("runner_id", "rating").agg(F.count(F.lit(1)).alias("ratings"))


def pickup_delay_histogram(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders by five-minute bucket of order-to-pickup delay."""
    placed = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("t0"))
    picked = delivered_runs(runner_orders).groupBy("order_id").agg(F.min("pickup_time").alias("t1"))
    delay = whole_seconds("t0", "t1")
    orders = placed.join(picked, "order_id").where(delay.isNotNull())
    bucket = (F.floor(delay / 300) * 5).cast("int")
    return orders.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("orders"))


def courier_scorecard(
    runner_orders: DataFrame, customer_orders: DataFrame, ratings: DataFrame, runners: DataFrame
) -> DataFrame:
    """One row per registered courier: volume, success, distance, speed, pickup and rating."""
    runs = clean_deliveries(runner_orders)
    delivered = F.col("cancellation") == ""
    placed = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("t0"))
    timed = runs.join(placed, "order_id", "left")
    secs = F.when(delivered, whole_seconds("t0", "pickup_time"))
    speed = F.when(
        delivered & (F.col("distance") != 0) & (F.col("duration") != 0),
        speed_kmh("distance", "duration"),
    )
    per_runner = timed.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(delivered).alias("delivered"),
        F.sum(F.when(delivered, F.col("distance"))).alias("km"),
        _mean_rounded(speed).alias("avg_speed"),
        F.sum(secs).alias("s"),
        F.count(secs).alias("n"),
    )
    rated_orders = runs.where(delivered).select("runner_id", "order_id").distinct()
    stars = (
        rated_orders.join(ratings.where(F.col("rating").isNotNull()), "order_id")
        .groupBy("runner_id")
        .agg(F.sum("rating").alias("rs"), F.count("rating").alias("rn"))
    )
    card = runners.select("runner_id").join(per_runner, "runner_id", "left").join(stars, "runner_id", "left")
    return card.select(
        "runner_id",
        F.coalesce("runs", F.lit(0).cast("long")).alias("runs"),
        F.coalesce("delivered", F.lit(0).cast("long")).alias("delivered"),
        round_ratio(F.col("delivered") * 100, "runs").alias("success_pct"),
        F.coalesce("km", F.lit(0)).cast("decimal(20,2)").alias("total_km"),
        "avg_speed",
        round_ratio("s", F.col("n") * 60).alias("avg_pickup_minutes"),
        round_ratio("rs", "rn").alias("avg_rating"),
    )


def robust_courier_speed(runner_orders: DataFrame) -> DataFrame:
    """Each courier's mean speed after repeated three-sigma clipping.

    Clipping keeps an interval of a courier's sorted speeds, so the loop
    state is one row per courier: the least and greatest kept speed with the
    kept mean and population deviation.  Each pass is one distributed
    aggregation of the speeds inside the current interval that also lie
    within three deviations of the mean; passes repeat until no courier
    drops a speed.  Only a one-row "anything dropped?" probe reaches the
    driver, and each state is checkpointed so the loop's lineage stays short.

    Trips of equal distance and duration are counted, and the counts dealt out
    by courier once.  A very busy courier is then no larger than the number of
    different trips, and a pass moves only the states between machines.
    """
    runs = delivered_runs(runner_orders).where(
        (F.col("distance") > 0) & (F.col("duration") > 0) & F.col("runner_id").isNotNull()
    )
    trips = staged_by(
        runs.groupBy("runner_id", "distance", "duration").agg(F.count(F.lit(1)).alias("n")), ["runner_id"]
    )
    exact = speed_kmh("distance", "duration")
    speeds = trips.select("runner_id", "n", exact.alias("exact"), exact.cast("double").alias("speed"))

    def clipped(state: DataFrame) -> DataFrame:
        """Figures of the speeds that ``state`` keeps, summed as distances from its mean, which rounds least."""
        off, n = F.col("speed") - F.col("m"), F.sum("n")
        inside = speeds.join(state.select("runner_id", "lo", "hi", "m", "s"), "runner_id").where(
            F.col("speed").between(F.col("lo"), F.col("hi"))
            & (F.abs(F.col("speed") - F.col("m")) <= F.col("s") * CLIP_SIGMAS + ROUNDING)
        )
        sums = inside.groupBy("runner_id").agg(
            n.alias("kept"),
            F.min("speed").alias("lo"),
            F.max("speed").alias("hi"),
            F.max("m").alias("m"),
            (F.sum(off * F.col("n")) / n).alias("d"),
            (F.sum(off * off * F.col("n")) / n).alias("v"),
            F.sum(F.col("exact") * F.col("n").cast("decimal(17,0)")).alias("total"),
        )
        spread = F.sqrt(F.greatest(F.col("v") - F.col("d") * F.col("d"), F.lit(0.0)))
        return sums.select("runner_id", "kept", "lo", "hi", (F.col("m") + F.col("d")).alias("m"), spread.alias("s"), "total")

    everything = speeds.groupBy("runner_id").agg(
        F.min("speed").alias("lo"),
        F.max("speed").alias("hi"),
        (F.sum(F.col("speed") * F.col("n")) / F.sum("n")).alias("m"),
        F.lit(float("inf")).alias("s"),
    )
    state = cut_lineage(clipped(everything).select("*", F.col("kept").alias("trips"), F.lit(0).alias("passes")))
    while True:
        prior = state.select("runner_id", "trips", "passes", F.col("kept").alias("before"))
        nxt = prior.join(clipped(state), "runner_id", "left")
        dropped = F.coalesce(F.col("kept"), F.lit(0)) < F.col("before")
        nxt = cut_lineage(
            nxt.select(
                "runner_id",
                "trips",
                F.coalesce("kept", F.lit(0).cast("long")).alias("kept"),
                "lo",
                "hi",
                "m",
                "s",
                "total",
                (F.col("passes") + F.when(dropped, 1).otherwise(0)).alias("passes"),
                dropped.alias("dropped"),
            )
        )
        changed = nxt.where("dropped").limit(1).count() > 0
        state = nxt.drop("dropped")
        if not changed:
            break
    return state.select(
        "runner_id",
        "trips",
        "kept",
        F.col("passes").cast("int").alias("passes"),
        F.when(F.col("kept") > 0, F.round(F.col("total") / F.col("kept"), 2)).cast("double").alias("robust_speed"),
    )



# Ratings at or below this score raise an alert.
LOW_RATING_MAX = 2


def low_rating_alerts(ratings: DataFrame, clean_runs: DataFrame) -> DataFrame:
    """One alert per low ratings row and delivered cleaned run of the same order.

    Works on batch and streaming inputs alike.
    """
    low = ratings.where(F.col("rating").between(1, LOW_RATING_MAX))
    delivered = clean_runs.where(F.col("cancellation") == "")
    return low.join(delivered, "order_id").select(
        "order_id", "runner_id", "rating", "comments", "distance", "duration"
    )

# ---------------------------------------------------------------- jobs


def low_rating_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return low_rating_alerts(t.ratings, clean_deliveries(t.runner_orders))


def weekly_signups_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_signups(Tables(spark, root).runners)


def avg_pickup_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return avg_pickup_minutes(t.customer_orders, t.runner_orders)


def prep_time_by_order_size_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prep_time_by_order_size(t.customer_orders, t.runner_orders)


def avg_distance_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return avg_distance_by_customer(t.customer_orders, t.runner_orders)


def delivery_time_range_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_time_range(Tables(spark, root).runner_orders)


def delivery_speed_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_speed(Tables(spark, root).runner_orders)


def delivery_success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_success_rate(Tables(spark, root).runner_orders)


def cancellation_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_breakdown(Tables(spark, root).runner_orders)


def runner_first_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return runner_first_delivery(t.runners, t.runner_orders)


def rating_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rating_distribution(t.ratings, t.runner_orders)


def pickup_delay_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pickup_delay_histogram(t.customer_orders, t.runner_orders)


def courier_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return courier_scorecard(t.runner_orders, t.customer_orders, t.ratings, t.runners)


def robust_courier_speed_job(spark: SparkSession, root: str) -> DataFrame:
    return robust_courier_speed(Tables(spark, root).runner_orders)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).


WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week,
  CAST(count(runner_id) AS BIGINT) AS runners_signed_up
FROM runners GROUP BY 1
"""

AVG_PICKUP_MINUTES_SQL = f"""
WITH {CLEAN_RUNS},
p AS (SELECT r.runner_id, date_diff('second', c.order_time, r.pickup_time) AS secs
      FROM customer_orders c JOIN clean_runs r ON c.order_id = r.order_id WHERE r.cancellation = '')
SELECT runner_id, {rounded('sum(secs)', '60 * count(secs)')} AS avg_time FROM p GROUP BY runner_id
"""

PREP_TIME_BY_ORDER_SIZE_SQL = f"""
WITH {CLEAN_RUNS},
g AS (SELECT c.order_id, date_diff('second', c.order_time, r.pickup_time) AS secs, count(c.order_id) AS pizza_count
      FROM clean_runs r LEFT JOIN customer_orders c ON r.order_id = c.order_id
      WHERE r.cancellation = '' GROUP BY 1, 2)
SELECT CAST(pizza_count AS BIGINT) AS pizza_count, {rounded('sum(secs)', '60 * count(secs)')} AS avg_time
FROM g GROUP BY pizza_count
"""

AVG_DISTANCE_BY_CUSTOMER_SQL = f"""
WITH {CLEAN_RUNS}
SELECT c.customer_id, {rounded('sum(CAST(r.distance * 100 AS BIGINT))', '100 * count(r.distance)')} AS avg_distance
FROM clean_runs r LEFT JOIN customer_orders c ON r.order_id = c.order_id
WHERE r.cancellation = '' GROUP BY c.customer_id
"""

DELIVERY_TIME_RANGE_SQL = f"""
WITH {CLEAN_RUNS}
SELECT max(duration) AS max_delivery_time, min(duration) AS min_delivery_time,
  max(duration) - min(duration) AS time_diff
FROM clean_runs WHERE duration <> 0
"""


DELIVERY_SPEED_SQL = f"""
WITH {CLEAN_RUNS}
SELECT runner_id, order_id, {rounded(f'sum({SPEED_E12})', f'count({SPEED_E12}) * 1000000000000')} AS avg_speed
FROM clean_runs WHERE distance IS NULL OR distance <> 0 GROUP BY runner_id, order_id
"""

DELIVERY_SUCCESS_RATE_SQL = f"""
WITH s AS (SELECT runner_id, count(*) FILTER (WHERE {missing('cancellation')}) AS d, count(*) AS n
           FROM runner_orders GROUP BY runner_id)
SELECT runner_id, CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 AS success_delivery_per FROM s
"""

CANCELLATION_BREAKDOWN_SQL = f"""
SELECT runner_id, lower(trim(cancellation)) AS reason, CAST(count(*) AS BIGINT) AS cancelled_runs
FROM runner_orders WHERE NOT {missing('cancellation')} GROUP BY 1, 2
"""

RUNNER_FIRST_DELIVERY_SQL = f"""
WITH {CLEAN_RUNS},
f AS (SELECT runner_id, min(pickup_time) AS first_pickup FROM clean_runs WHERE cancellation = '' GROUP BY runner_id)
SELECT r.runner_id, r.registration_date, f.first_pickup,
  CAST(CAST(f.first_pickup AS DATE) - r.registration_date AS INTEGER) AS days_to_first
FROM runners r LEFT JOIN f ON r.runner_id = f.runner_id
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT r.runner_id, t.rating, CAST(count(*) AS BIGINT) AS ratings
FROM ratings t LEFT JOIN (SELECT order_id, runner_id FROM runner_orders WHERE {missing('cancellation')}) r
  ON t.order_id = r.order_id
GROUP BY 1, 2
"""

PICKUP_DELAY_HISTOGRAM_SQL = f"""
WITH {CLEAN_RUNS},
o AS (SELECT order_id, min(order_time) AS t0 FROM customer_orders GROUP BY order_id),
p AS (SELECT order_id, min(pickup_time) AS t1 FROM clean_runs WHERE cancellation = '' GROUP BY order_id),
d AS (SELECT date_diff('second', o.t0, p.t1) AS delay FROM o JOIN p ON o.order_id = p.order_id)
SELECT CAST(5 * floor(delay / 300) AS INTEGER) AS bucket_start, CAST(count(*) AS BIGINT) AS orders
FROM d WHERE delay IS NOT NULL GROUP BY 1
"""

COURIER_SCORECARD_SQL = f"""
WITH {CLEAN_RUNS},
o AS (SELECT order_id, min(order_time) AS t0 FROM customer_orders GROUP BY order_id),
x AS (SELECT r.*, date_diff('second', o.t0, r.pickup_time) AS secs,
        CASE WHEN r.distance <> 0 AND r.duration <> 0
             THEN CAST(r.distance * 100 AS HUGEINT) * 600000000000 // r.duration END AS sp
      FROM clean_runs r LEFT JOIN o ON r.order_id = o.order_id),
a AS (SELECT runner_id, count(*) AS runs, count(*) FILTER (WHERE cancellation = '') AS delivered,
        sum(distance) FILTER (WHERE cancellation = '') AS km,
        sum(sp) FILTER (WHERE cancellation = '') AS sps, count(sp) FILTER (WHERE cancellation = '') AS spn,
        sum(secs) FILTER (WHERE cancellation = '') AS s, count(secs) FILTER (WHERE cancellation = '') AS n
      FROM x GROUP BY runner_id),
st AS (SELECT d.runner_id, sum(t.rating) AS rs, count(t.rating) AS rn
       FROM (SELECT DISTINCT runner_id, order_id FROM clean_runs WHERE cancellation = '') d
       JOIN ratings t ON d.order_id = t.order_id GROUP BY d.runner_id)
SELECT r.runner_id, CAST(coalesce(a.runs, 0) AS BIGINT) AS runs, CAST(coalesce(a.delivered, 0) AS BIGINT) AS delivered,
  {rounded('100 * a.delivered', 'coalesce(a.runs, 0)')} AS success_pct,
  CAST(coalesce(a.km, 0) AS DECIMAL(20,2)) AS total_km,
  {rounded('a.sps', 'a.spn * 1000000000000')} AS avg_speed,
  {rounded('a.s', '60 * coalesce(a.n, 0)')} AS avg_pickup_minutes,
  {rounded('st.rs', 'coalesce(st.rn, 0)')} AS avg_rating
FROM runners r LEFT JOIN a ON r.runner_id = a.runner_id LEFT JOIN st ON r.runner_id = st.runner_id
"""

LOW_RATING_ALERTS_SQL = f"""
WITH {CLEAN_RUNS}
SELECT order_id, runner_id, rating, comments, distance, duration
FROM ratings JOIN clean_runs USING (order_id) WHERE rating IN (1, 2) AND cancellation = ''
"""
