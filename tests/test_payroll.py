"""The pay ledger: closed months stay as they are, loads can be repeated, late runs show up as corrections."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablewise.plans import payroll
from tablewise.sources import schemas, store

DAY = dt.date
RUNS = [
    (1, 7, "2021-01-31 23:59:59", "1.25km", "10", ""),
    (1, 7, "2021-01-31 23:59:59", "1.25 km", "10 mins", None),  # the same run, sent again
    (2, 7, "2021-01-02 10:00:00", "0.5km", "10", "null"),
    (3, 7, "2021-02-01 00:00:00", "10km", "10", ""),
    (4, 8, "2021-01-05 10:00:00", "3km", "10", ""),
    (5, 9, "2021-01-05 10:00:00", "3km", "10", ""),
    (6, None, "2021-01-05 10:00:00", "3km", "10", ""),
    (7, 7, "null", "3km", "10", ""),
    (8, 7, "2021-01-05 10:00:00", "unknown", "10", ""),
    (9, 7, "2021-01-05 10:00:00", "3km", "10", "Customer Cancellation"),
]
JANUARY = {(DAY(2021, 1, 1), 7, 2, "1.75", "0.53"), (DAY(2021, 1, 1), 8, 1, "3.00", "0.90")}
FEBRUARY = {(DAY(2021, 2, 1), 7, 1, "10.00", "3.00")}


def rows(ledger):
    found = [(r.pay_month, r.runner_id, r.runs, str(r.km), str(r.pay)) for r in ledger.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture
def feed(spark, tmp_path):
    """Write a source folder with the given runs; couriers 7 and 8 are known."""

    def write(runs):
        root = str(tmp_path / "source")
        runs = spark.createDataFrame(runs, schemas.RUNNER_ORDERS)
        runs.write.mode("overwrite").parquet(f"{root}/runner_orders.parquet")
        couriers = spark.createDataFrame([(7, DAY(2020, 1, 1)), (8, None)], schemas.RUNNERS)
        couriers.write.mode("overwrite").parquet(f"{root}/runners.parquet")
        return root

    return write


def test_months_close_once(spark, feed, tmp_path):
    home = str(tmp_path / "store")
    root = feed(RUNS)
    job = lambda **more: payroll.courier_pay_ledger_job(spark, root, home, **more)
    assert rows(job(until=DAY(2021, 1, 31))) == set()
    assert rows(job(until=DAY(2021, 2, 1))) == JANUARY
    january = store.ledger_parts(spark, payroll.LEDGER, root, home)
    assert rows(job()) == JANUARY | FEBRUARY
    aside = store.read_stored(spark, payroll.SET_ASIDE, root, home)
    assert {(r.order_id, r.reason) for r in aside.collect()} == {
        (5, "unknown_runner"), (6, "unknown_runner"), (7, "no_pickup_time"), (8, "no_distance")
    }
    # More runs of January come in, and the rate goes up: January stays as it was paid.
    late = (10, 8, "2021-01-30 10:00:00", "5km", "10", "")
    feed([*RUNS, late, (11, 8, "2021-03-01 10:00:00", "0.05km", "10", "")])
    ledger = job(rate=Decimal("0.50"))
    assert rows(ledger) == JANUARY | FEBRUARY | {(DAY(2021, 3, 1), 8, 1, "0.05", "0.03")}
    assert store.ledger_parts(spark, payroll.LEDGER, root, home).items() >= january.items()
    pay = payroll.monthly_pay(payroll.checked_runs(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("runner_orders", "runners"))))
    fixes = payroll.pay_corrections(pay.where("pay_month < '2021-03-01'"), ledger.where("pay_month < '2021-03-01'"))
    assert rows(fixes) == {(DAY(2021, 1, 1), 8, 1, "5.00", "1.50")}


def test_a_month_that_fails_halfway_is_loaded_next_time(spark, feed, tmp_path, monkeypatch):
    home, root = str(tmp_path / "store"), feed(RUNS)
    append = payroll.append_part

    def stops(df, name, part, *where):
        if part == "2021-02-01":
            raise RuntimeError("stopped")
        append(df, name, part, *where)

    monkeypatch.setattr(payroll, "append_part", stops)
    with pytest.raises(RuntimeError):
        payroll.courier_pay_ledger_job(spark, root, home)
    assert rows(store.read_ledger(spark, payroll.LEDGER, schemas.COURIER_PAY, root, home)) == JANUARY
    monkeypatch.undo()
    assert rows(payroll.courier_pay_ledger_job(spark, root, home)) == JANUARY | FEBRUARY


def test_of_two_loads_at_once_the_first_counts(spark, tmp_path):
    home = str(tmp_path)
    for n in (3, 5):
        store.append_part(spark.range(n), "t", "a", "/s", home)
    store.append_part(spark.range(2), "t", "b", "/s", home)
    assert store.read_ledger(spark, "t", spark.range(1).schema, "/s", home).count() == 5
    assert store.read_ledger(spark, "other", spark.range(1).schema, "/s", home).count() == 0
