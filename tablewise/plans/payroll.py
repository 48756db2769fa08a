"""Courier pay by the kilometre, kept in a ledger that is closed month by month.

A month that is in the ledger is settled: later loads leave it as it is, however
often they run.  Runs that reach the feed after their month was closed show up as
corrections, to be paid by hand or with a later month.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.sqltext import CLEAN_RUNS
from tablewise.plans.cleaning import delivered_runs
from tablewise.sources.readers import Tables
from tablewise.sources.schemas import COURIER_PAY
from tablewise.sources.store import append_part, cut_lineage, ledger_parts, read_ledger, store_table

PAY_PER_KM = Decimal("0.30")
LEDGER = "courier_pay"
SET_ASIDE = "courier_runs_not_payable"


def checked_runs(runner_orders: DataFrame, runners: DataFrame) -> DataFrame:
    """Delivered runs without re-sent copies; ``reason`` says why a run cannot be paid, else it is NULL."""
    runs = delivered_runs(runner_orders).distinct()
    known = runners.select(F.col("runner_id").alias("__known")).distinct()
    reason = (
        F.when(F.col("__known").isNull(), "unknown_runner")
        .when(F.col("pickup_time").isNull(), "no_pickup_time")
        .when(~F.coalesce(F.col("distance") > 0, F.lit(False)), "no_distance")
    )
    return (
        runs.join(known, F.col("runner_id") == F.col("__known"), "left").withColumn("reason", reason).drop("__known")
    )


def monthly_pay(checked: DataFrame, rate: Decimal = PAY_PER_KM) -> DataFrame:
    """Runs, kilometres and pay per calendar month of pickup and courier.

    Pay is rounded once, on the month's kilometres.
    """
    month = F.trunc(F.col("pickup_time").cast("date"), "month").alias("pay_month")
    totals = (
        checked.where("reason is null")
        .groupBy(month, "runner_id")
        .agg(F.count("*").alias("runs"), F.sum("distance").cast("decimal(20,2)").alias("km"))
    )
    return totals.withColumn("pay", F.round(F.col("km") * F.lit(Decimal(str(rate))), 2).cast("decimal(20,2)"))


def close_months(
    pay: DataFrame, source: str, store: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Append the months of ``pay`` that are not in the ledger yet, oldest first, and return the ledger.

    With ``until``, months that reach that day or go beyond it stay open.
    """
    spark = pay.sparkSession
    closed = ledger_parts(spark, LEDGER, source, store)
    over = F.lit(True) if until is None else F.add_months("pay_month", 1) <= F.lit(until)
    for (month,) in pay.where(over).select("pay_month").distinct().orderBy("pay_month").collect():
        if str(month) not in closed:
            append_part(pay.where(F.col("pay_month") == month).coalesce(1), LEDGER, str(month), source, store)
    return read_ledger(spark, LEDGER, COURIER_PAY, source, store)


def pay_corrections(pay: DataFrame, ledger: DataFrame) -> DataFrame:
    """What closed months lack, or hold too much, against the runs known by now."""
    keys, figures = ["pay_month", "runner_id"], ["runs", "km", "pay"]
    settled = ledger.select(*keys, *[F.col(c).alias(f"settled_{c}") for c in figures])
    known = pay.join(ledger.select("pay_month").distinct(), "pay_month", "left_semi")
    both = known.join(settled, keys, "full")
    missing = [(F.coalesce(c, F.lit(0)) - F.coalesce(f"settled_{c}", F.lit(0))).alias(c) for c in figures]
    return both.select(*keys, *missing).where("runs <> 0 or km <> 0 or pay <> 0")


# ---------------------------------------------------------------- jobs


def courier_pay_ledger_job(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    rate: Decimal = PAY_PER_KM,
    until: dt.date | None = None,
) -> DataFrame:
    """Set runs that cannot be paid aside, close every new month and return the whole ledger."""
    t = Tables(spark, root)
    checked = cut_lineage(checked_runs(t.runner_orders, t.runners))
    store_table(checked.where("reason is not null"), SET_ASIDE, root, store)
    return close_months(cut_lineage(monthly_pay(checked, rate)), root, store, until)


# ---------------------------------------------------------------- reference SQL
# What the ledger holds after its first load (DuckDB dialect): cents are counted in whole numbers.

COURIER_PAY_LEDGER_SQL = f"""
WITH {CLEAN_RUNS},
payable AS (
  SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration FROM clean_runs
  WHERE cancellation = '' AND pickup_time IS NOT NULL AND distance > 0
    AND runner_id IN (SELECT runner_id FROM runners)
), totals AS (
  SELECT CAST(date_trunc('month', pickup_time) AS DATE) AS pay_month, runner_id,
    count(*) AS runs, sum(distance) AS km
  FROM payable GROUP BY 1, 2
)
SELECT pay_month, runner_id, CAST(runs AS BIGINT) AS runs, CAST(km AS DECIMAL(20,2)) AS km,
  CAST(CAST((CAST(km * 100 AS BIGINT) * 30 + 50) // 100 AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS pay
FROM totals
"""
