"""Streaming versions of the cleaning jobs, running totals and reports.

Each job reads its inputs with Structured Streaming, keeps its progress in a
checkpoint beside its output (see ``runtime``), and returns the current
stored result as a DataFrame once the data available at start is consumed.
Run again, a job resumes from its checkpoint: files already processed are
skipped and a half-finished micro-batch is replayed into the same place, so
no row is lost or counted twice.

Three output shapes are used:

* **append tables** (file sink, exactly once) for row-by-row results;
* **update logs** for keyed aggregates: every micro-batch stores the keys it
  changed under ``batch_id=<n>``, and the current table is each key's row from
  its latest batch;
* **delta logs** for sums over pairs from a stream-stream join: each batch
  stores its partial sums and the current table adds them up.

No watermark is set where a result must count rows however late they arrive;
the state those operators keep is then bounded by the number of keys (orders,
customers), not by rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.plans import loyalty
from tablewise.plans.cleaning import clean_deliveries, clean_order_lists
from tablewise.plans.couriers import low_rating_alerts
from tablewise.plans.orders import order_sessions
from tablewise.plans.reports import REPORT_COLUMNS, delivery_report, delivery_report_from_clean
from tablewise.sources.readers import Tables
from tablewise.streaming.runtime import (
    batch_log_writer,
    read_batch_log,
    read_stream,
    run,
    stream_folder,
)


def _latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that changed it."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, "__v.*")


def _append_table(
    spark: SparkSession,
    name: str,
    root: str,
    rows: DataFrame,
    store: str | None,
    trigger: dict | None,
) -> DataFrame:
    folder = stream_folder(spark, name, root, store)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
    )
    run(writer, trigger)
    return spark.read.schema(rows.schema).parquet(f"{folder}/table")


def _logged(
    spark: SparkSession,
    name: str,
    root: str,
    rows: DataFrame,
    mode: str,
    store: str | None,
    trigger: dict | None,
) -> DataFrame:
    """Run ``rows`` into a batch log and return the whole log."""
    folder = stream_folder(spark, name, root, store)
    writer = (
        rows.writeStream.foreachBatch(batch_log_writer(f"{folder}/log"))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode(mode)
    )
    run(writer, trigger)
    return read_batch_log(spark, f"{folder}/log", rows.schema)


# ---------------------------------------------------------------- cleaning


def stream_clean_order_items(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Clean pizza rows as they arrive and append them to a stored table."""
    rows = clean_order_lists(read_stream(spark, root, "customer_orders"))
    return _append_table(spark, "stream_clean_order_items", root, rows, store, trigger)


def stream_clean_deliveries(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Clean and type courier rows as they arrive and append them to a stored table."""
    rows = clean_deliveries(read_stream(spark, root, "runner_orders"))
    return _append_table(spark, "stream_clean_deliveries", root, rows, store, trigger)


# ---------------------------------------------------------------- running totals


def stream_customer_spend(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Running spend per loyalty customer; the menu is a fixed lookup table.

    A stateful aggregation keeps one total per customer and emits the
    customers each micro-batch changed; partial aggregation before the
    shuffle keeps a very busy customer from loading one task.
    """
    purchases = read_stream(spark, root, "purchases")
    totals = loyalty.customer_spend(purchases, Tables(spark, root).menu)
    log = _logged(spark, "stream_customer_spend", root, totals, "update", store, trigger)
    return _latest_rows(log, ["customer_id"]).select("customer_id", "total_amount")


def stream_promo_points(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    trigger: dict | None = None,
    cutoff: dt.date = loyalty.PROMO_CUTOFF,
) -> DataFrame:
    """Members' promotional points as purchases and sign-ups stream in.

    Purchases and sign-ups meet in a stream-stream join without a watermark,
    so a sign-up that arrives after the member's purchases still rates them.
    Each micro-batch stores the points of the pairs it produced per customer;
    the current table adds those partial sums.
    """
    purchases = read_stream(spark, root, "purchases").where(F.col("order_date") <= F.lit(cutoff))
    members = read_stream(spark, root, "members")
    pairs = loyalty.member_purchase_pairs(purchases, members)
    priced = pairs.join(Tables(spark, root).menu, "product_id")
    earned = priced.select("customer_id", loyalty.promo_earned().alias("points"))
    folder = stream_folder(spark, "stream_promo_points", root, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("customer_id").agg(F.sum("points").alias("points"))
        batch_log_writer(f"{folder}/log")(sums, batch_id)

    writer = (
        earned.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
    )
    run(writer, trigger)
    schema = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("points", T.LongType())])
    log = read_batch_log(spark, f"{folder}/log", schema)
    return log.groupBy("customer_id").agg(F.sum("points").alias("points"))


def stream_hourly_order_volume(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Pizzas and distinct orders per clock hour, late rows included.

    The stream keeps a row count per (hour, order), which makes the distinct
    order count exact however late a row arrives; the current table sums
    those counts per hour.
    """
    rows = read_stream(spark, root, "customer_orders").where(F.col("order_time").isNotNull())
    per_order = rows.groupBy(
        F.window("order_time", "1 hour").start.alias("window_start"), "order_id"
    ).agg(F.count(F.lit(1)).alias("pizzas"))
    log = _logged(spark, "stream_hourly_order_volume", root, per_order, "update", store, trigger)
    latest = _latest_rows(log, ["window_start", "order_id"])
    return latest.groupBy("window_start").agg(
        F.sum("pizzas").alias("pizzas"), F.count("order_id").alias("orders")
    )


def stream_order_sessions(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Each delivery customer's orders grouped into sessions (gaps over one hour).

    The stream keeps one row per (customer, order) with its earliest time and
    row count; sessions are then cut from that table, so a late row that
    bridges two sessions merges them.
    """
    rows = read_stream(spark, root, "customer_orders").where(
        F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()
    )
    per_order = rows.groupBy("customer_id", "order_id").agg(
        F.min("order_time").alias("order_time"), F.count(F.lit(1)).alias("pizzas")
    )
    log = _logged(spark, "stream_order_sessions", root, per_order, "update", store, trigger)
    return order_sessions(_latest_rows(log, ["customer_id", "order_id"]))


# ---------------------------------------------------------------- reports and alerts


def stream_low_rating_alerts(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """An alert for every low rating of a delivered order, appended as runs arrive.

    Ratings and courier rows meet in a stream-stream inner join keyed by
    order; a low rating waits in state until its delivered run arrives.
    """
    ratings = read_stream(spark, root, "ratings")
    runs = clean_deliveries(read_stream(spark, root, "runner_orders"))
    alerts = low_rating_alerts(ratings, runs)
    return _append_table(spark, "stream_low_rating_alerts", root, alerts, store, trigger)


#: The feeds of the report, with the columns it needs of their cleaned rows.
_REPORT_SOURCES = {
    "customer_orders": ["order_id", "customer_id", "pizza_id", "order_time"],
    "runner_orders": ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"],
    "ratings": ["order_id", "rating"],
}
#: Arrivals lie in folders by ranges of so many order ids; ranges share this many folders in turn.
ORDERS_PER_RANGE = 1 << 20
RANGE_FOLDERS = 1024


def _order_range() -> Column:
    ranges = F.floor(F.col("order_id") / ORDERS_PER_RANGE)
    return F.pmod(ranges, F.lit(RANGE_FOLDERS)).cast("int").alias("order_range")


def _arrived(log: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of ``log`` for the ``touched`` orders, read only from the folders of their ranges."""
    ranges = [r["order_range"] for r in touched.select(_order_range()).distinct().collect()]
    return log.where(F.col("order_range").isin(ranges)).join(touched, "order_id", "left_semi")


def stream_delivery_report(
    spark: SparkSession, root: str, store: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Delivered-order report rows kept current as pizza rows, runs and ratings arrive.

    The three feeds are cleaned and read as one stream.  Every micro-batch stores
    what the report needs of its new rows, then rebuilds the report of just the
    orders it touched from these rows and the earlier ones of the same orders, and
    stores those report rows under its batch id.
    Order ids rise with time, so a batch reads back the folders of recent orders
    and of the few that late rows belong to, not the whole history.
    The current report holds, per order, the rows of the latest batch that
    touched it; an order that now has no report rows keeps none.
    """
    cleaned = {
        "customer_orders": clean_order_lists(read_stream(spark, root, "customer_orders")),
        "runner_orders": clean_deliveries(read_stream(spark, root, "runner_orders")),
        "ratings": read_stream(spark, root, "ratings"),
    }
    feeds = [cleaned[name].select(*cols, F.lit(name).alias("__feed")) for name, cols in _REPORT_SOURCES.items()]
    arrivals = feeds[0]
    for feed in feeds[1:]:
        arrivals = arrivals.unionByName(feed, allowMissingColumns=True)
    arrivals = arrivals.select("*", _order_range())
    folder = stream_folder(spark, "delivery_report_of_cleaned_rows", root, store)
    arrival_schema = arrivals.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_log_writer(f"{folder}/arrivals", "order_range")(batch, batch_id)
        log = read_batch_log(spark, f"{folder}/arrivals", arrival_schema)
        mine = log.where(F.col("batch_id") == batch_id)
        if batch_id > 0:
            earlier = log.where(F.col("batch_id") < batch_id)
            mine = mine.unionByName(_arrived(earlier, mine.select("order_id").distinct()))
        report = delivery_report_from_clean(
            *(mine.where(F.col("__feed") == name).select(*cols) for name, cols in _REPORT_SOURCES.items())
        )
        batch_log_writer(f"{folder}/report")(report, batch_id)

    writer = arrivals.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    run(writer, trigger)
    # Rows of the first batch replace none.
    later = read_batch_log(spark, f"{folder}/arrivals", arrival_schema).where(F.col("batch_id") > 0)
    last = later.groupBy("order_id").agg(F.max("batch_id").alias("last_batch"))
    report_schema = delivery_report(*(Tables(spark, root).get(n) for n in _REPORT_SOURCES)).schema
    report = read_batch_log(spark, f"{folder}/report", report_schema)
    replaced = (report["order_id"] == last["order_id"]) & (report["batch_id"] < last["last_batch"])
    return report.join(last, replaced, "left_anti").select(*REPORT_COLUMNS)


__all__ = [
    "stream_clean_order_items",
    "stream_clean_deliveries",
    "stream_customer_spend",
    "stream_promo_points",
    "stream_hourly_order_volume",
    "stream_order_sessions",
    "stream_low_rating_alerts",
    "stream_delivery_report",
]
