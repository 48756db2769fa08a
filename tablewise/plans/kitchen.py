"""Planning the kitchen: how much of each topping to stock, and which new pizzas to offer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import parse_ids
from tablewise.plans.cleaning import normalize_recipes
from tablewise.plans.ingredients import topping_uses
from tablewise.sources.readers import Tables

PLAN_START = dt.date(2021, 12, 1)
PLAN_DAYS = 7
#: Days of orders that the plan learns from.
HISTORY_DAYS = 56
#: Share of days on which the stock should do.
SERVICE_LEVEL = 0.95


def topping_stock_plan(
    customer_orders: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    start: dt.date = PLAN_START,
    days: int = PLAN_DAYS,
) -> DataFrame:
    """Portions of each topping to have ready on each of the coming ``days``.

    A topping's expected use is its daily mean, times how busy that weekday is for all
    toppings together.  How far real use went beyond that, in units of the expected
    use's root, is taken from all toppings and days of the last weeks; the stock
    covers all but one in twenty of those cases.  No order from ``start`` on is read.
    """
    day = F.to_date("order_time")
    items = customer_orders.where((day < F.lit(start)) & (day >= F.lit(start - dt.timedelta(days=HISTORY_DAYS))))
    items = items.select("pizza_id", "exclusions", "extras", day.alias("day"), F.lit(1).alias("runs"))
    used = topping_uses(items, pizza_recipes, ["day"])
    # Days without any use count too, from the first day of orders on.
    since = items.agg(F.min("day").alias("first_day"))
    past = F.explode(F.sequence(F.col("first_day"), F.lit(start - dt.timedelta(days=1))))
    grid = pizza_toppings.select("topping_id").crossJoin(F.broadcast(since.where("first_day is not null").select(past.alias("day"))))
    history = grid.join(used, ["topping_id", "day"], "left").select(
        "topping_id", F.dayofweek("day").alias("weekday"), F.coalesce("n", F.lit(0)).alias("n")
    )
    level = history.groupBy("topping_id").agg(F.avg("n").alias("level"))
    overall = history.agg(F.avg("n").alias("mean"))
    busy = (
        history.groupBy("weekday")
        .agg(F.avg("n").alias("on_day"))
        .crossJoin(F.broadcast(overall))
        .select("weekday", F.when(F.col("mean") > 0, F.col("on_day") / F.col("mean")).otherwise(0.0).alias("busy"))
    )
    expected = F.col("level") * F.col("busy")
    beyond = F.when(expected > 0, (F.col("n") - expected) / F.sqrt(expected))
    margin = (
        history.join(level, "topping_id").join(busy, "weekday").agg(F.percentile(beyond, F.lit(SERVICE_LEVEL)).alias("margin"))
    )
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("plan_date")
    stock = F.ceil(F.greatest(expected + F.col("margin") * F.sqrt(expected), F.lit(0.0)))
    return (
        pizza_toppings.select("topping_id", "topping_name", ahead)
        .join(level, "topping_id", "left")
        .join(busy, F.dayofweek("plan_date") == F.col("weekday"), "left")
        .crossJoin(F.broadcast(margin))
        .select("topping_id", "topping_name", "plan_date", F.coalesce(stock, F.lit(0)).cast("long").alias("stock"))
    )


def new_pizza_ideas(customer_orders: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Topping sets that customers made by leaving out and adding, and that no standard pizza has.

    The menu's standard sets and the topping catalogue are small lookups; each order's
    set is worked out inside its row.
    """
    known = pizza_toppings.select("topping_id").distinct()
    standard = (
        normalize_recipes(pizza_recipes)
        .join(known, F.col("standard_toppings") == F.col("topping_id"), "left_semi")
        .groupBy("pizza_id")
        .agg(F.array_sort(F.collect_set("standard_toppings")).alias("standard"))
    )
    menu = standard.agg(F.collect_set("standard").alias("menu")).crossJoin(known.agg(F.collect_set("topping_id").alias("known")))
    ids = lambda listed: F.coalesce(parse_ids(listed), F.array().cast("array<int>"))
    left = F.array_except("standard", ids("exclusions"))
    ordered = F.array_sort(F.array_union(left, F.array_intersect(ids("extras"), "known")))
    return (
        customer_orders.join(standard, "pizza_id")
        .crossJoin(F.broadcast(menu))
        .select("customer_id", "menu", ordered.alias("ordered"))
        .where((F.size("ordered") > 0) & ~F.array_contains("menu", F.col("ordered")))
        .groupBy(F.array_join(F.col("ordered").cast("array<string>"), ", ").alias("toppings"), "customer_id")
        .agg(F.count("*").alias("pizzas"))
        .groupBy("toppings")
        .agg(F.sum("pizzas").alias("pizzas"), F.count("customer_id").alias("customers"))
    )


# ---------------------------------------------------------------- jobs


def topping_stock_plan_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return topping_stock_plan(t.customer_orders, t.pizza_recipes, t.pizza_toppings)


def new_pizza_ideas_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_pizza_ideas(t.customer_orders, t.pizza_recipes, t.pizza_toppings)
