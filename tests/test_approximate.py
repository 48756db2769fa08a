"""Approximate analyses stay within their stated error of the exact answer.

Exact answers come from DuckDB over the same Parquet files.
"""

from __future__ import annotations

import math
import os

import pytest

from tablewise.plans import approximate
from tablewise.sources.readers import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    import duckdb

    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for name in ("customer_orders", "runner_orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


def test_daily_unique_customers(spark, source):
    root, con = source
    got = {r.order_day: r.approx_customers for r in approximate.approx_daily_unique_customers_job(spark, root).collect()}
    exact = dict(
        con.sql(
            "SELECT CAST(order_time AS DATE), count(DISTINCT customer_id) FROM customer_orders "
            "WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    close = sum(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[d] == n for d, n in exact.items() if n <= 100)


def test_duration_quantiles(spark, source):
    root, con = source
    got = approximate.approx_duration_quantiles_job(spark, root).collect()
    durations = {}
    for runner, d in con.sql(
        """SELECT runner_id, TRY_CAST(regexp_extract(trim(duration), '^([0-9]+)', 1) AS INTEGER) AS d
           FROM runner_orders
           WHERE runner_id IS NOT NULL
             AND (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null'))"""
    ).fetchall():
        if d is not None and d > 0:
            durations.setdefault(runner, []).append(d)
    assert {r.runner_id for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r.runner_id])
        n = len(values)
        assert r.runs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1


def test_top_extras(spark, source):
    root, con = source
    got = {r.topping_id: r.approx_count for r in approximate.approx_top_extras_job(spark, root).collect()}
    exact = dict(
        con.sql(
            """SELECT CAST(p AS INTEGER), count(*) FROM (
                 SELECT trim(unnest(string_split(extras, ','))) AS p FROM customer_orders WHERE extras IS NOT NULL)
               WHERE regexp_matches(p, '^[0-9]+$') AND TRY_CAST(p AS INTEGER) IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    total = sum(exact.values())
    for tid, n in exact.items():
        if n >= 0.01 * total:
            assert tid in got
        if n < 0.005 * total:
            assert tid not in got
    for tid, c in got.items():
        assert abs(c - exact[tid]) <= 0.005 * total


def test_sample_orders(spark, source):
    root, con = source
    first = approximate.sample_orders_by_day_job(spark, root)
    rows = first.collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        map(tuple, approximate.sample_orders_by_day_job(spark, root).collect()), key=repr
    )
    kept = {r.order_id for r in rows}
    all_rows = Tables(spark, root).customer_orders.collect()
    by_order = {}
    for r in all_rows:
        by_order.setdefault(r.order_id, []).append(r)
    days = {}
    for oid, rs in by_order.items():
        times = [r.order_time for r in rs if r.order_time is not None]
        if times:
            days.setdefault(min(times).date(), []).append(oid)
    # Whole orders only, and only orders that have a time.
    assert len(rows) == sum(len(by_order[o]) for o in kept)
    assert all(any(r.order_time is not None for r in by_order[o]) for o in kept)
    f = approximate.SAMPLE_FRACTION
    for day, oids in days.items():
        n = len(oids)
        k = sum(o in kept for o in oids)
        assert abs(k - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
