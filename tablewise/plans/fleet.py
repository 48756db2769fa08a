"""Planning the courier fleet: load by hour, runs on the road at once, speed over time, sign-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import speed_kmh
from tablewise.functions.sqltext import CLEAN_RUNS, SPEED_E12
from tablewise.plans.cleaning import delivered_runs
from tablewise.sources.readers import Tables

TREND_DAYS = 30


def hour_of(time: str) -> Column:
    """The first moment of a time's clock hour, without any time zone."""
    return F.col(time) - F.make_dt_interval(mins=F.minute(time), secs=F.second(time).cast("decimal(18,6)"))


def courier_hourly_load(runner_orders: DataFrame) -> DataFrame:
    """Delivered runs and kilometres per courier and clock hour of pickup."""
    runs = delivered_runs(runner_orders).where("pickup_time is not null")
    return runs.groupBy("runner_id", hour_of("pickup_time").alias("hour_start")).agg(
        F.count("*").alias("runs"),
        F.coalesce(F.sum("distance"), F.lit(0)).cast("decimal(20,2)").alias("km"),
    )


def deliveries_under_way(runner_orders: DataFrame) -> DataFrame:
    """Pickups per clock hour, and the most runs on the road at the moment of one of them.

    Runs that start count +1 and those that end -1.  The changes are first added up
    by second, which bounds their number by the time covered, then by hour; so only
    hours meet in one task, and each hour is gone through by itself, from the number
    of runs that it takes over.
    """
    runs = delivered_runs(runner_orders).where("pickup_time is not null and duration > 0")
    ends = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    event = lambda at, started, change: F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(change).alias("change"))
    seconds = (
        runs.select(F.inline(F.array(event(F.col("pickup_time"), 1, 1), event(ends, 0, -1))))
        .groupBy("at")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .withColumn("hour_start", hour_of("at"))
    )
    earlier = Window.orderBy("of_hour").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = (
        seconds.groupBy(F.col("hour_start").alias("of_hour"))
        .agg(F.sum("change").alias("net"))
        .select("of_hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    )
    so_far = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    return (
        seconds.withColumn("inside", so_far)
        .join(taken_over, F.col("hour_start") == F.col("of_hour"))
        .where("started > 0")
        .groupBy("hour_start")
        .agg(F.sum("started").alias("pickups"), F.max(F.col("before") + F.col("inside")).alias("peak"))
    )


def courier_speed_trend(runner_orders: DataFrame) -> DataFrame:
    """Each courier's trips and the slope of their speed over time, in km/h per 30 days.

    The slope comes from means and products that tasks add up, so a busy courier loads none.
    """
    runs = delivered_runs(runner_orders).where(
        "runner_id is not null and pickup_time is not null and distance > 0 and duration > 0"
    )
    days = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit("2020-01-01 00:00:00")), "pickup_time") / F.lit(86_400.0)
    slope = F.regr_slope(speed_kmh("distance", "duration").cast("double"), days / TREND_DAYS)
    # Adding zero turns -0.0 into 0.0.
    return runs.groupBy("runner_id").agg(F.count("*").alias("trips"), (F.round(slope, 4) + 0.0).alias("trend"))


def signups_by_calendar_week(runners: DataFrame) -> DataFrame:
    """Courier sign-ups per year and week; weeks start on Sunday, days before the year's first are week 0."""
    day = F.col("registration_date")
    week = F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")
    return runners.groupBy(F.year(day).alias("year"), week.alias("week")).agg(F.count("*").alias("runners_signed_up"))


# ---------------------------------------------------------------- jobs


def courier_hourly_load_job(spark: SparkSession, root: str) -> DataFrame:
    return courier_hourly_load(Tables(spark, root).runner_orders)


def deliveries_under_way_job(spark: SparkSession, root: str) -> DataFrame:
    return deliveries_under_way(Tables(spark, root).runner_orders)


def courier_speed_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return courier_speed_trend(Tables(spark, root).runner_orders)


def signups_by_calendar_week_job(spark: SparkSession, root: str) -> DataFrame:
    return signups_by_calendar_week(Tables(spark, root).runners)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).

COURIER_HOURLY_LOAD_SQL = f"""
WITH {CLEAN_RUNS}
SELECT runner_id, CAST(date_trunc('hour', pickup_time) AS TIMESTAMP) AS hour_start,
  CAST(count(*) AS BIGINT) AS runs, CAST(coalesce(sum(distance), 0) AS DECIMAL(20,2)) AS km
FROM clean_runs WHERE cancellation = '' AND pickup_time IS NOT NULL GROUP BY ALL
"""

DELIVERIES_UNDER_WAY_SQL = f"""
WITH {CLEAN_RUNS},
trips AS (
  SELECT pickup_time AS a, pickup_time + to_minutes(duration) AS z FROM clean_runs
  WHERE cancellation = '' AND pickup_time IS NOT NULL AND duration > 0
),
moments AS (SELECT a, count(*) AS n FROM trips GROUP BY a),
at_once AS (SELECT m.a, m.n, count(*) AS busy FROM moments m JOIN trips t ON t.a <= m.a AND t.z > m.a GROUP BY ALL)
SELECT CAST(date_trunc('hour', a) AS TIMESTAMP) AS hour_start, CAST(sum(n) AS BIGINT) AS pickups, max(busy) AS peak
FROM at_once GROUP BY 1
"""

COURIER_SPEED_TREND_SQL = f"""
WITH {CLEAN_RUNS}
SELECT runner_id, count(*) AS trips, CASE WHEN min(pickup_time) < max(pickup_time)
  THEN round(regr_slope({SPEED_E12} / 1e12, epoch(pickup_time) / 2592000), 4) + 0.0 END AS trend
FROM clean_runs
WHERE cancellation = '' AND runner_id IS NOT NULL AND pickup_time IS NOT NULL AND distance > 0 AND duration > 0
GROUP BY runner_id
"""

SIGNUPS_BY_CALENDAR_WEEK_SQL = """
SELECT CAST(year(registration_date) AS INTEGER) AS year,
  CAST(strftime(registration_date, '%U') AS INTEGER) AS week, count(*) AS runners_signed_up
FROM runners GROUP BY ALL
"""
