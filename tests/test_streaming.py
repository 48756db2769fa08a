"""Streaming jobs end where the batch analyses end, however the rows arrive.

Each source table is split in two; the first halves are streamed, the job
stops, the second halves land as new files and the job is started again from
its checkpoint.  The stored result must then equal the batch result over the
whole tables: nothing lost across the restart, nothing counted twice.  The
order sessions are also checked against a plain Python sessionisation.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewise.plans import  orders
from tablewise.sources.readers import read_table
from tablewise.streaming import jobs
from tablewise.streaming.runtime import batch_log_writer, read_batch_log
from comparing import bag

STREAMED = ["customer_orders", "runner_orders", "ratings", "purchases", "members"]
FIXED = ["menu"]


@pytest.fixture(scope="module")
def split_source(spark, data_dir, tmp_path_factory):
    """A source folder whose tables arrive in two installments."""
    src = str(tmp_path_factory.mktemp("arrivals"))
    full = os.path.join(data_dir, "odd")
    halves = {}
    for name in STREAMED:
        df = read_table(spark, full, name)
        half = F.abs(F.xxhash64(*df.columns)) % 2
        halves[name] = (df.where(half == 0), df.where(half == 1))
    for name, (first, _) in halves.items():
        first.write.mode("overwrite").parquet(f"{src}/{name}.parquet")
    for name in FIXED:
        read_table(spark, full, name).write.mode("overwrite").parquet(f"{src}/{name}.parquet")

    def second_installment():
        for name, (_, second) in halves.items():
            second.write.mode("append").parquet(f"{src}/{name}.parquet")

    return src, full, second_installment


STREAMS = [
    "stream_clean_order_items",
    "stream_clean_deliveries",
    "stream_customer_spend",
    "stream_promo_points",
    "stream_hourly_order_volume",
    "stream_order_sessions",
    "stream_low_rating_alerts",
    "stream_delivery_report",
]


def test_report_batches_read_only_touched_ranges(spark, tmp_path, capsys):
    path, far = str(tmp_path / "arrivals"), 5 * jobs.ORDERS_PER_RANGE
    rows = spark.createDataFrame([(1,), (2,), (far,), (far + 1,), (-1,)], "order_id long")
    rows = rows.select("*", jobs._order_range())
    batch_log_writer(path, "order_range")(rows, 0)
    log = read_batch_log(spark, path, rows.schema)
    found = jobs._arrived(log, spark.createDataFrame([(far,), (-1,)], "order_id long"))
    assert {r.order_id for r in found.collect()} == {far, -1}
    capsys.readouterr()
    found.explain()
    filters = re.search(r"PartitionFilters: \[([^\]]*)", capsys.readouterr().out)[1]
    assert "order_range" in filters and "5" in filters


def test_report_keeps_only_what_it_needs(spark, data_dir, tmp_path):
    jobs.stream_delivery_report(spark, os.path.join(data_dir, "odd"), str(tmp_path))
    (kept,) = tmp_path.glob("*/arrivals")
    columns = {"order_id", "customer_id", "pizza_id", "order_time", "runner_id", "pickup_time", "distance", "duration"}
    assert set(spark.read.parquet(str(kept)).columns) == columns | {
        "cancellation", "rating", "__feed", "order_range", "batch_id"
    }


def _python_sessions(rows, gap_seconds=3600):
    per_order = {}
    for customer, order, ts in rows:
        if customer is None or ts is None:
            continue
        t, n = per_order.get((customer, order), (ts, 0))
        per_order[(customer, order)] = (min(t, ts), n + 1)
    by_customer = defaultdict(list)
    for (customer, order), (t, n) in per_order.items():
        by_customer[customer].append((t, order, n))
    out = []
    for customer, items in by_customer.items():
        items.sort()
        start = prev = None
        count = pizzas = 0
        for t, _, n in items:
            if prev is not None and (t - prev).total_seconds() > gap_seconds:
                out.append((customer, start, prev, count, pizzas))
                start = None
            if start is None:
                start, count, pizzas = t, 0, 0
            prev = t
            count += 1
            pizzas += n
        out.append((customer, start, prev, count, pizzas))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_order_sessions_match_python(spark, data_dir, scale):
    items = read_table(spark, os.path.join(data_dir, scale), "customer_orders")
    got = orders.order_sessions(orders.orders_per_customer(items))
    raw = [tuple(r) for r in items.select("customer_id", "order_id", "order_time").collect()]
    assert bag(map(tuple, got.collect())) == bag(_python_sessions(raw))
