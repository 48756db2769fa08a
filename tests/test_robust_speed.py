"""The robust courier speed matches a plain Python clipping loop."""

from __future__ import annotations

import os
import statistics

import pytest

from tablewise.functions.sqltext import CLEAN_RUNS
from tablewise.plans import couriers


def _python_robust(speeds):
    kept = list(speeds)
    passes = 0
    while True:
        m = statistics.fmean(kept)
        s = statistics.pstdev(kept)
        inside = [x for x in kept if abs(x - m) <= 3 * s]
        if len(inside) == len(kept):
            return len(kept), passes, m
        kept = inside
        passes += 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_robust_speed_matches_python(spark, data_dir, scale):
    import duckdb

    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW runner_orders AS SELECT * FROM read_parquet('{root}/runner_orders.parquet')")
    speeds = {}
    for runner, distance, duration in con.sql(
        f"""WITH {CLEAN_RUNS}
            SELECT runner_id, distance, duration FROM clean_runs
            WHERE cancellation = '' AND distance > 0 AND duration > 0 AND runner_id IS NOT NULL"""
    ).fetchall():
        speeds.setdefault(runner, []).append(float(distance * 60 / duration))
    got = {r.runner_id: r for r in couriers.robust_courier_speed_job(spark, root).collect()}
    assert set(got) == set(speeds)
    for runner, values in speeds.items():
        kept, passes, mean = _python_robust(values)
        row = got[runner]
        assert (row.trips, row.kept, row.passes) == (len(values), kept, passes), runner
        assert abs(row.robust_speed - mean) <= 0.005 + 1e-9, runner
