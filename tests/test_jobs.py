"""Small hand-worked cases: stored tables, row numbers, and analyses without reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewise.functions import columns
from tablewise.operators.relational import number_rows
from tablewise.llm import common
from tablewise.plans import couriers, ingredients, pricing
from tablewise.sources import schemas, store

DAY = dt.date


def rows(frame):
    return Counter(map(tuple, frame.collect()))


@pytest.fixture
def menu_source(spark, tmp_path):
    """Two source folders with different menus."""
    out = []
    for k, names in enumerate([[(1, "Meat"), (2, "Veg")], [(1, "Only")]]):
        root = str(tmp_path / f"source{k}")
        tables = {"pizza_names": names, "pizza_recipes": [(1, "1, 2")], "pizza_toppings": [(1, "Bacon"), (2, "Beef")]}
        for name, data in tables.items():
            spark.createDataFrame(data, schemas.RAW_TABLES[name]).write.parquet(f"{root}/{name}.parquet")
        out.append(root)
    return out


def test_menu_grows_by_source_and_keeps_earlier_types(spark, menu_source, tmp_path):
    home = str(tmp_path / "store")
    first = ingredients.extend_menu_job(spark, menu_source[0], home, 30, "New", "2")
    want = {(1, "Meat", "1, 2"): 1, (2, "Veg", None): 1, (30, "New", "2"): 1}
    assert rows(first) == want
    second = ingredients.extend_menu_job(spark, menu_source[0], home, 31, "Newer", "1")
    assert rows(second) == want | {(31, "Newer", "1"): 1}
    assert rows(ingredients.extend_menu_job(spark, menu_source[0], home, 31, "Newer", "1")) == rows(second)
    assert rows(first) == want  # its version is still there
    assert rows(ingredients.extend_menu_job(spark, menu_source[1], home, 30, "New", "2")) == {
        (1, "Only", "1, 2"): 1,
        (30, "New", "2"): 1,
    }


def test_a_load_that_stops_keeps_the_old_table(spark, tmp_path):
    home = str(tmp_path)
    store.store_table(spark.range(3), "t", "/a", home)
    fails = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.store_table(fails, "t", "/a", home)
    assert store.read_stored(spark, "t", "/a", home).count() == 3
    assert store.read_stored(spark, "t", "/b", home) is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_have_no_gaps(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    table = spark.range(60_000).select((F.col("id") * 7919 % 20011 * 5).alias("k"), (F.col("id") % 3).alias("v"))
    table = table.unionAll(spark.sql("select null, 1L")).repartition(5)
    got = number_rows(table, ["k", "v"], "n").collect()
    spark.conf.unset("spark.sql.exchange.reuse")
    ordered = sorted(got, key=lambda r: r.n)
    assert [r.n for r in ordered] == list(range(1, 60_002))
    keys = [(r.k is not None, r.k or 0, r.v) for r in ordered]
    assert keys == sorted(keys)


def delivery_tables(spark, orders, runs):
    at = dt.datetime(2020, 1, 1, 12)
    return (
        spark.createDataFrame([(o, 2**40 + o, p, x, e, at) for o, p, x, e in orders], schemas.RAW_TABLES["customer_orders"]),
        spark.createDataFrame([(o, 1, "2020-01-01 12:30:00", d, m, "") for o, d, m in runs], schemas.RAW_TABLES["runner_orders"]),
    )


def test_equal_speeds_are_all_kept(spark):
    _, runs = delivery_tables(spark, [(1, 1, None, None)], [(k, "5.3km", "11 minutes") for k in range(3)])
    (got,) = couriers.robust_courier_speed(runs).collect()
    assert (got.trips, got.kept, got.robust_speed) == (3, 3, 28.91)


def test_equal_trips_are_counted_not_repeated(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(couriers, "staged_by", lambda df, keys: kept.append(common.staged_by(df, keys)) or kept[0])
    trips = [(k, "5km", "10") for k in range(30)] + [(30 + k, "6km", "10") for k in range(30)] + [(60, "90km", "10")]
    _, runs = delivery_tables(spark, [(1, 1, None, None)], trips)
    (got,) = couriers.robust_courier_speed(runs).collect()
    assert (got.trips, got.kept, got.passes, got.robust_speed) == (61, 60, 1, 33.0)
    assert kept[0].count() == 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_missing_extras_cost_nothing(spark, ansi):
    orders, runs = delivery_tables(spark, [(1, 1, None, None), (1, 2, "", "1, 4")], [(1, "5km", "10")])
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    (got,) = pricing.revenue_per_extra(orders, runs).collect()
    spark.conf.unset("spark.sql.ansi.enabled")
    assert got.total_revenue == "$ 24"


def test_white_space_is_more_than_blanks(spark):
    texts = spark.createDataFrame([("\tnull\n",), (" \r\n",), ("\t2020-02-29 10:11:12\n",), ("2021-02-29 10:11:12",)], "t string")
    got = texts.select(columns.is_missing("t"), columns.parse_pickup("t")).collect()
    assert [tuple(r) for r in got] == [(True, None), (True, None), (False, dt.datetime(2020, 2, 29, 10, 11, 12)), (False, None)]
