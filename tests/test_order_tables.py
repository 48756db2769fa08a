"""Loads, row numbers, labels and quality checks on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_jobs import rows

from tablewise.operators.relational import in_sorted_parts
from tablewise.plans import ingredients, quality
from tablewise.sources import loaders, schemas, store

DAY = dt.date
NOON = dt.datetime(2021, 1, 1, 12)
TOPPINGS = [(1, "Bacon"), (4, "Cheese"), (5, "Chicken"), (7, None)]


def items(spark, *given):
    """(pizza type, exclusions, extras) as raw pizza rows, numbered by order."""
    return spark.createDataFrame([(k, 5, *r, NOON) for k, r in enumerate(given)], schemas.CUSTOMER_ORDERS)


def table(spark, name, data):
    return spark.createDataFrame(data, schemas.RAW_TABLES[name])


@pytest.mark.parametrize(
    ("load", "names"),
    [(loaders.load_loyalty_tables, schemas.LOYALTY_TABLES), (loaders.load_delivery_tables, schemas.DELIVERY_TABLES)],
)
def test_a_second_load_replaces_the_first(spark, tmp_path, load, names):
    root, home = str(tmp_path / "source"), str(tmp_path / "store")
    value = {"string": " null", "int": 3, "bigint": 4, "date": DAY(2021, 1, 1), "timestamp_ntz": NOON}
    for count in (3, 2):
        for n, (name, schema) in enumerate(names.items()):
            row = tuple(value[f.dataType.simpleString()] for f in schema)
            data = [row] * count + [(None,) * len(schema)] * n
            table(spark, name, data).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        assert rows(load(spark, root, home)) == {(name, count + n): 1 for n, name in enumerate(names)}
    for name, schema in names.items():
        kept = store.read_stored(spark, name, root, home)
        assert kept.schema == schema
        assert rows(kept) == rows(spark.read.parquet(f"{root}/{name}.parquet"))


def test_sorted_parts_stay_level_under_skew(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    third = spark.range(20_000).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("v"))
    others = spark.range(40_000).select((F.col("id") + 100).alias("k"), F.lit(0).cast("long").alias("v"))
    outlier = spark.sql("select 9000000000000000000L, 0L")
    sizes = in_sorted_parts(third.unionAll(others).unionAll(outlier), ["k", "v"]).groupBy("__part").count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 2 * 60_001 / 8


def test_labels_of_the_common_pizzas(spark):
    cases = [
        ((1, None, "null"), "Meat Lovers"),
        ((2, "", " NULL "), "Veg Lovers"),
        ((1, " 4, 2", ""), "Meat Lovers - Exclude Cheese"),
        ((2, "4", None), "Veg Lovers - Exclude Cheese"),
        ((1, None, "1,9"), "Meat Lovers - Extra Bacon"),
        ((2, "", "1"), "Veg Lovers - Extra Bacon"),
        ((1, "4", "1, 5"), "Meat Lovers - Exclude Cheese, Extra Bacon,Chicken"),
        ((1, "2, 6", "1, 4"), "Meat Lovers - Exclude - BBQ Sauce,mushrooms, Extra - Bacon,Cheese"),
        ((1, "4", "1,5"), None),
        ((1, "14", ""), None),
        ((2, "2, 6", "1, 4"), None),
        ((3, "", ""), None),
    ]
    names = table(spark, "pizza_names", [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Other")])
    got = ingredients.item_labels(items(spark, *[c for c, _ in cases], (9, "", ""), (None, "", "")), names)
    assert {r.order_id: r.order_item for r in got.collect()} == {k: label for k, (_, label) in enumerate(cases)}
    assert {(r.exclusions, r.extras) for r in got.where("order_id < 2").collect()} == {("", "")}


def test_labels_composed_from_names(spark):
    orders = items(spark, (1, "5 ,4, 4,x", "99"), (1, None, "7, 1"), (1, "null", ""), (2, "", ""), (1, "null", ""))
    names = table(spark, "pizza_names", [(1, "Plain")])
    got = ingredients.composed_item_labels(orders, names, table(spark, "pizza_toppings", TOPPINGS))
    assert rows(got) == dict.fromkeys(
        [(1, 0, "Plain", "Plain - Exclude Cheese, Chicken"), (2, 1, "Plain", "Plain - Extra Bacon"), (3, 2, "Plain", "Plain"), (5, 4, "Plain", "Plain")], 1
    )


def test_pizza_rows_with_the_first_failed_check(spark):
    orders = items(spark, (1, "4, ,7", " null "), (1, "4x", "9"), (1, "", "1,9"), (9, "x", ""), (None, "", ""), (1, "", "00000000000000000001"))
    more = [(10, None, None, "x", None, None), (11, 5, 1, "x", None, None), (11, 5, 1, "x", None, None)]
    names, toppings = table(spark, "pizza_names", [(1, "Plain")]), table(spark, "pizza_toppings", TOPPINGS)
    got = quality.validate_order_items(orders.unionAll(table(spark, "customer_orders", more)), names, toppings)
    assert sorted((r.order_id, r.reason) for r in got.collect()) == [
        (1, "bad_exclusions"), (2, "bad_extras"), (3, "unknown_pizza"), (4, "null_pizza"), (10, "null_customer"),
        (11, "null_order_time"), (11, "null_order_time"),
    ]
    assert got.columns == [*schemas.CUSTOMER_ORDERS.names, "reason"]


def test_courier_rows_with_the_first_failed_check(spark):
    given = [
        (0, 7, "2021-01-01 12:00:00", " 5km", "9", "null"),
        (0, None, "x", "x", "x", None),
        (0, 8, "x", "x", "x", None),
        (0, 7, "2021-02-30 12:00:00", "x", "x", ""),
        (0, 7, "2021-01-01 12:30:00", "km 5", "x", ""),
        (0, 7, "2021-01-01 12:30:00", "5", None, ""),
        (0, 7, "2021-01-01 11:59:59", "5", "9", ""),
        (99, 7, "2021-01-01 11:59:59", "5", "9", ""),  # nobody knows when it was ordered
        (0, 7, "null", None, None, "Customer Cancellation"),
    ]
    runs, couriers = table(spark, "runner_orders", given), table(spark, "runners", [(7, None)])
    got = quality.validate_deliveries(runs, couriers, items(spark, (1, None, None)))
    reasons = ["null_runner", "unknown_runner", "bad_pickup", "bad_distance", "bad_duration", "pickup_before_order"]
    assert rows(got) == {(*row, reason): 1 for row, reason in zip(given[1:7], reasons)}
    profile = {tuple(r[:3]): r.rows for r in quality.data_quality_profile(items(spark, (1, "1,x", " "), (1, "NULL", "1, ")), runs).collect()}
    assert profile == {
        ("customer_orders", "exclusions", "unreadable"): 1, ("customer_orders", "exclusions", "null_text"): 1,
        ("customer_orders", "extras", "blank"): 1, ("customer_orders", "extras", "ok"): 1,
        ("runner_orders", "pickup_time", "ok"): 5, ("runner_orders", "pickup_time", "unreadable"): 3,
        ("runner_orders", "pickup_time", "null_text"): 1,
        ("runner_orders", "distance", "ok"): 4, ("runner_orders", "distance", "unreadable"): 4, ("runner_orders", "distance", "null"): 1,
        ("runner_orders", "duration", "ok"): 3, ("runner_orders", "duration", "unreadable"): 4, ("runner_orders", "duration", "null"): 2,
        ("runner_orders", "cancellation", "null_text"): 1, ("runner_orders", "cancellation", "null"): 2,
        ("runner_orders", "cancellation", "blank"): 5, ("runner_orders", "cancellation", "ok"): 1,
    }
