"""Stock plan, new pizzas, shared tables and reorders."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from test_jobs import rows

from tablewise.plans import feedback, kitchen, sharing
from tablewise.plans.ingredients import topping_uses
from tablewise.sources import schemas, store
from tablewise.sources.readers import Tables


def table(spark, name, data):
    return spark.createDataFrame(data, schemas.RAW_TABLES[name])


def test_stock_seldom_runs_out_and_wastes_little(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    orders, recipes, toppings = t.customer_orders, t.pizza_recipes, t.pizza_toppings
    plan = {(r.topping_id, r.plan_date): r.stock for r in kitchen.topping_stock_plan(orders, recipes, toppings).collect()}
    assert len(plan) == 40 * 7
    week = orders.where("order_time >= '2021-12-01' and order_time < '2021-12-08'").selectExpr("*", "date(order_time) as day", "1 as runs")
    used = {(r.topping_id, r.day): r.n for r in topping_uses(week, recipes, ["day"]).collect()}
    assert sum(used.get(k, 0) > n for k, n in plan.items()) <= 0.2 * len(plan)
    assert sum(plan.values()) <= 1.5 * sum(used.get(k, 0) for k in plan)


def test_stock_without_any_history(spark):
    at = dt.datetime(2021, 12, 1)
    orders = table(spark, "customer_orders", [(1, 1, 1, None, "1", at)])
    menu = table(spark, "pizza_recipes", [(1, "1")]), table(spark, "pizza_toppings", [(1, "Bacon"), (2, "Beef")])
    assert {r.stock for r in kitchen.topping_stock_plan(orders, *menu).collect()} == {0}
    earlier = orders.selectExpr("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time - interval 1 day as order_time")
    plan = kitchen.topping_stock_plan(orders.unionAll(earlier), *menu, days=14).collect()
    # Two portions on the one Tuesday known, none of the other topping.
    assert {(r.topping_id, r.plan_date.day): r.stock for r in plan if r.stock} == {(1, 7): 2, (1, 14): 2}


def test_sets_that_no_recipe_has(spark):
    at = dt.datetime(2021, 1, 1)
    given = [
        (7, 1, "2", "10 ,10"), (7, 1, " 2,99", "10"), (8, 1, None, "3, 10,2"), (None, 1, "2", "10"), (8, 1, "2", "2"),
        (8, 1, "3", "null"), (8, 1, "1,2", "1,x"), (8, 1, "1,2", ""), (8, 3, "", "1"), (8, None, "", "1"), (8, 4, "", "1"),
    ]
    orders = table(spark, "customer_orders", [(k, *r, at) for k, r in enumerate(given)])
    recipes = table(spark, "pizza_recipes", [(1, "1, 2"), (1, "2,1,88"), (2, "1"), (3, None), (4, "88")])
    toppings = table(spark, "pizza_toppings", [(k, "x") for k in (1, 2, 3, 10)])
    assert rows(kitchen.new_pizza_ideas(orders, recipes, toppings)) == {("1, 10", 3, 1): 1, ("1, 2, 3, 10", 1, 1): 1}


def test_shared_tables_hold_codes_for_card_numbers(spark, tmp_path):
    root, home = str(tmp_path / "source"), str(tmp_path / "store")
    day = dt.date(2021, 1, 1)
    bought = [("C1", day, 1), ("C1", day, 1), ("C1", None, 2), ("C2", day, 1), ("GUEST", day, 1), (None, day, 1), ("guest", day, 3), ("", day, 4)]
    joined = [("C1", day), ("C3", None)]
    table(spark, "purchases", bought).write.parquet(f"{root}/purchases.parquet")
    table(spark, "members", joined).write.parquet(f"{root}/members.parquet")
    shared = sharing.share_loyalty_data(spark, root, home).collect()
    code = {r.product_id: r.customer_id for r in shared if r.product_id > 1}
    assert Counter(r.order_date for r in shared) == Counter(r[1] for r in bought)
    assert sorted(Counter(r.customer_id for r in shared).values()) == [1, 1, 1, 1, 1, 3]
    kept = {r.customer_id for r in shared}
    assert {None, "GUEST"} < kept and not kept & {"C1", "C2", "guest", ""}
    members = {r.join_date: r.customer_id for r in store.read_stored(spark, sharing.SHARED, root, home, "members").collect()}
    assert members[day] == code[2] and members[None] not in kept
    again = sharing.share_loyalty_data(spark, root, home).collect()
    assert not {r.customer_id for r in again} & (kept - {None, "GUEST"})


def test_orders_followed_by_another(spark):
    at = lambda day, hour=12: dt.datetime(2021, 1, 1, hour) + dt.timedelta(days=day)
    given = [(1, 5, at(0)), (1, 5, None), (2, 5, at(10)), (3, 5, at(20, 13)), (4, 6, at(0)), (5, 6, at(0)), (6, 7, at(1)), (6, 8, None), (7, 9, at(40)), (8, None, at(90))]
    orders = table(spark, "customer_orders", [(o, c, 1, None, None, t) for o, c, t in given])
    runs = table(spark, "runner_orders", [(o, 1, None, None, None, x) for o, x in [(1, ""), (2, None), (2, "cancelled"), (3, "cancelled"), (5, ""), (6, "")]])
    rated = table(spark, "ratings", [(1, 4, None), (1, 2, None), (2, 5, None), (3, 5, None), (5, 9, None), (5, None, None)])
    # Order 2 is followed an hour too late, orders 4 and 5 came at one moment, and 7 is the last known.
    assert rows(feedback.reorders_by_outcome(orders, runs, rated, days=10)) == {
        ("low", 1, 1, 1.0): 1, ("good", 1, 0, 0.0): 1, ("undelivered", 2, 0, 0.0): 1, ("unrated", 3, 0, 0.0): 1,
    }
