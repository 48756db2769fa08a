"""Ingredient analyses: recipes, extras and exclusions, labels and the menu.

Topping lists are parsed inside each row (split, trim, keep digit pieces);
the recipe and topping lookups are small dimension tables that Spark
broadcasts on its own when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import leading_int, parse_ids
from tablewise.operators.relational import explode_id_list, number_rows, top_one
from tablewise.plans.cleaning import ITEM_COLUMNS, clean_order_lists, normalize_recipes
from tablewise.plans.orders import delivered_items
from tablewise.functions.sqltext import DELIVERED_PAIRS, id_rows
from tablewise.sources.readers import Tables
from tablewise.sources.store import read_stored, store_table

# Readable labels for the eight common pizza rows, tried in order; the first
# match wins and any other row gets no label.  Each rule is
# (pizza type, exclusions test, extras test, label), where a test is '' for
# an empty list, ('first', n) for a list whose leading id is n, or an exact
# list text.
LABEL_RULES = [
    (1, "", "", "Meat Lovers"),
    (2, "", "", "Veg Lovers"),
    (1, ("first", 4), "", "Meat Lovers - Exclude Cheese"),
    (2, ("first", 4), "", "Veg Lovers - Exclude Cheese"),
    (1, "", ("first", 1), "Meat Lovers - Extra Bacon"),
    (2, "", ("first", 1), "Veg Lovers - Extra Bacon"),
    (1, ("first", 4), "1, 5", "Meat Lovers - Exclude Cheese, Extra Bacon,Chicken"),
    (1, "2, 6", "1, 4", "Meat Lovers - Exclude - BBQ Sauce,mushrooms, Extra - Bacon,Cheese"),
]

NEW_PIZZA_ID = 25
NEW_PIZZA_NAME = "Supreme"


def standard_ingredients(
    pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Topping names of each pizza name, joined by ',' in topping-id order.

    A recipe is bounded by the topping catalogue, so its names are gathered
    into one array per pizza name and sorted by id.
    """
    pairs = (
        normalize_recipes(pizza_recipes)
        .join(pizza_names, "pizza_id", "left")
        .join(
            pizza_toppings.withColumnRenamed("topping_id", "standard_toppings"),
            "standard_toppings",
            "left",
        )
    )
    grouped = pairs.groupBy("pizza_name").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("topping_name").isNotNull(),
                    F.struct(F.col("standard_toppings").alias("id"), F.col("topping_name").alias("name")),
                )
            )
        ).alias("t")
    )
    names = F.transform("t", lambda x: x["name"])
    return grouped.select(
        "pizza_name",
        F.when(F.size("t") > 0, F.array_join(names, ",")).alias("standard_ingredients"),
    )


def _topping_counts(customer_orders: DataFrame, list_col: str) -> DataFrame:
    return explode_id_list(customer_orders.select(list_col), list_col).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_extra(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most added extra over all pizza rows; NULL when unknown or absent.

    Always one row: the winner (ties to the lowest id) is looked up with a
    global aggregate, which yields NULL when nothing was added.
    """
    winner = top_one(_topping_counts(customer_orders, "extras"), "n", ["topping_id"])
    named = winner.join(pizza_toppings, "topping_id", "left")
    return named.agg(F.max("topping_name").alias("most_added_extra"))


def top_exclusion(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The most excluded known topping; no row when none is known."""
    counts = _topping_counts(customer_orders, "exclusions").join(pizza_toppings, "topping_id")
    winner = top_one(counts, "n", ["topping_id"])
    return winner.select(F.col("topping_name").alias("most_common_exclusion"))


def _rule_test(c: str, test) -> F.Column:
    if isinstance(test, tuple):
        return leading_int(c) == test[1]
    return F.col(c) == test


def item_labels(customer_orders: DataFrame, pizza_names: DataFrame, rules=LABEL_RULES) -> DataFrame:
    """A label per pizza row from ``rules`` (first match wins), else NULL."""
    rows = clean_order_lists(customer_orders).join(pizza_names, "pizza_id")
    label = None
    for pizza, excl, extra, text in rules:
        cond = (F.col("pizza_id") == pizza) & _rule_test("exclusions", excl) & _rule_test("extras", extra)
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return rows.select(
        "order_id", "pizza_id", "pizza_name", "exclusions", "extras", label.alias("order_item")
    )


def composed_item_labels(
    customer_orders: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """A label for every named pizza row: name, excluded and extra topping names.

    Each list's known names appear once in ascending id order, after ' - Exclude '
    and ' - Extra '.  Names are looked up inside the row, in the whole topping
    catalogue as one map.
    """
    named = number_rows(clean_order_lists(customer_orders), ITEM_COLUMNS, "record_id").join(pizza_names, "pizza_id")
    known = pizza_toppings.where("topping_name is not null").select("topping_id", "topping_name")
    catalogue = known.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name"))).alias("names"))

    def part(listed: str, prefix: str):
        ids = F.array_sort(F.array_distinct(F.coalesce(parse_ids(listed), F.array().cast("array<int>"))))
        names = F.array_compact(F.transform(ids, lambda i: F.try_element_at("names", i)))
        return F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ", "))).otherwise("")

    label = F.concat("pizza_name", part("exclusions", " - Exclude "), part("extras", " - Extra "))
    return named.crossJoin(F.broadcast(catalogue)).select("record_id", "order_id", "pizza_name", label.alias("order_item"))


def topping_uses(items: DataFrame, pizza_recipes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Portions ``n`` of each topping in pizza rows that count ``runs`` times each, per value of ``by``.

    A pizza takes its type's standard toppings without the excluded ones, and every
    listed extra.  Pizzas are first counted per type and exclusion set, so that recipes
    are spread over distinct combinations rather than pizza rows.
    """
    excluded = items.groupBy(
        *by, "pizza_id", F.array_sort(F.array_distinct(F.coalesce(parse_ids("exclusions"), F.array()))).alias("ex")
    ).agg(F.sum("runs").alias("n"))
    recipe = normalize_recipes(pizza_recipes).distinct().withColumnRenamed("standard_toppings", "topping_id")
    standard = (
        excluded.join(recipe, "pizza_id")
        .where(~F.array_contains("ex", F.col("topping_id")))
        .groupBy(*by, "topping_id")
        .agg(F.sum("n").alias("n"))
    )
    extra = explode_id_list(items.select(*by, "extras", "runs"), "extras").groupBy(*by, "topping_id").agg(
        F.sum("runs").alias("n")
    )
    return standard.unionByName(extra).groupBy(*by, "topping_id").agg(F.sum("n").cast("long").alias("n"))


def ingredient_usage(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
) -> DataFrame:
    """How often each topping went into delivered pizzas: recipe less exclusions plus extras."""
    totals = topping_uses(delivered_items(customer_orders, runner_orders), pizza_recipes)
    return (
        totals.withColumnRenamed("n", "times_used")
        .join(pizza_toppings, "topping_id")
        .where(F.col("times_used") > 0)
        .select("topping_id", "topping_name", "times_used")
    )


def topping_pair_counts(customer_orders: DataFrame) -> DataFrame:
    """Pizza rows whose extras hold both toppings of each pair.

    Pairs are generated inside each row from its sorted distinct extras, a
    list bounded by the topping catalogue.
    """
    ids = F.array_sort(F.array_distinct(F.coalesce(parse_ids("extras"), F.array())))
    rows = customer_orders.select(ids.alias("ids")).where(F.size("ids") > 1)
    pairs = rows.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ids",
                    lambda x, i: F.transform(
                        F.slice("ids", i + 2, F.size("ids")),
                        lambda y: F.struct(x.alias("topping_a"), y.alias("topping_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.topping_a", "p.topping_b")
    return pairs.groupBy("topping_a", "topping_b").agg(F.count(F.lit(1)).alias("pizzas"))


def extend_menu(
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    new_id: int = NEW_PIZZA_ID,
    new_name: str = NEW_PIZZA_NAME,
    new_toppings: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Names and recipes with the new type upserted: any earlier rows of its id replaced.

    Without ``new_toppings`` the recipe lists every topping id, ascending,
    joined by ', '.
    """
    spark = pizza_names.sparkSession
    if new_toppings is None:
        toppings = pizza_toppings.agg(
            F.array_join(F.array_sort(F.collect_list("topping_id")), ", ").alias("toppings")
        )
    else:
        toppings = spark.range(1).select(F.lit(new_toppings).alias("toppings"))
    keep = ~F.coalesce(F.col("pizza_id") == new_id, F.lit(False))
    names = pizza_names.where(keep).unionByName(
        spark.range(1).select(F.lit(new_id).cast("int").alias("pizza_id"), F.lit(new_name).alias("pizza_name"))
    )
    recipes = pizza_recipes.where(keep).unionByName(
        toppings.select(F.lit(new_id).cast("int").alias("pizza_id"), F.col("toppings").cast("string"))
    )
    return names, recipes


def menu_listing(pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Each pizza name with each of its recipes; names without a recipe get NULL."""
    return pizza_names.join(pizza_recipes, "pizza_id", "left").select("pizza_id", "pizza_name", "toppings")


# ---------------------------------------------------------------- jobs


def standard_ingredients_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return standard_ingredients(t.pizza_recipes, t.pizza_names, t.pizza_toppings)


def top_extra_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_extra(t.customer_orders, t.pizza_toppings)


def top_exclusion_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_exclusion(t.customer_orders, t.pizza_toppings)


def item_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return item_labels(t.customer_orders, t.pizza_names)


def composed_item_labels_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return composed_item_labels(t.customer_orders, t.pizza_names, t.pizza_toppings)


def ingredient_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredient_usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.pizza_toppings)


def topping_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return topping_pair_counts(Tables(spark, root).customer_orders)


def extend_menu_job(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    new_id: int = NEW_PIZZA_ID,
    new_name: str = NEW_PIZZA_NAME,
    new_toppings: str | None = None,
) -> DataFrame:
    """Upsert the new type into the stored names and recipes, then list the menu.

    This job owns the tables ``menu_names`` and ``menu_recipes``, which hold the
    menu of one source folder with all types added so far; it starts from the
    raw files.  Reruns replace the new type's rows, never add a second copy.
    """
    t = Tables(spark, root)

    names = read_stored(spark, "menu_names", root, store)
    recipes = read_stored(spark, "menu_recipes", root, store)
    names, recipes = extend_menu(
        t.pizza_names if names is None else names,
        t.pizza_recipes if recipes is None else recipes,
        t.pizza_toppings,
        new_id,
        new_name,
        new_toppings,
    )
    recipes = store_table(recipes, "menu_recipes", root, store)
    names = store_table(names, "menu_names", root, store)
    return menu_listing(names, recipes)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).

INGREDIENT_USAGE_SQL = f"""
WITH {DELIVERED_PAIRS},
pairs AS (SELECT row_number() OVER () AS pid, pizza_id, exclusions, extras FROM delivered_pairs),
std AS (SELECT DISTINCT pizza_id, id FROM {id_rows('pizza_recipes', 'toppings', 'pizza_id')}),
excl AS (SELECT DISTINCT pid, id FROM {id_rows('pairs', 'exclusions', 'pid')}),
kept AS (
  SELECT p.pid, s.id FROM pairs p JOIN std s ON p.pizza_id = s.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.pid = p.pid AND e.id = s.id)
),
ext AS (SELECT pid, id FROM {id_rows('pairs', 'extras', 'pid')}),
tot AS (SELECT id, count(*) AS n FROM (SELECT id FROM kept UNION ALL SELECT id FROM ext) GROUP BY id)
SELECT t.topping_id, t.topping_name, CAST(tot.n AS BIGINT) AS times_used
FROM tot JOIN pizza_toppings t ON t.topping_id = tot.id
WHERE tot.n > 0
"""

TOP_EXTRA_SQL = f"""
WITH ids AS {id_rows('customer_orders', 'extras')},
c AS (SELECT id, count(*) AS n FROM ids GROUP BY id),
w AS (SELECT id FROM c ORDER BY n DESC, id LIMIT 1)
SELECT (SELECT t.topping_name FROM w LEFT JOIN pizza_toppings t ON t.topping_id = w.id) AS most_added_extra
"""

TOP_EXCLUSION_SQL = f"""
WITH ids AS {id_rows('customer_orders', 'exclusions')},
c AS (
  SELECT t.topping_id, t.topping_name, count(*) AS n
  FROM ids JOIN pizza_toppings t ON t.topping_id = ids.id GROUP BY t.topping_id, t.topping_name
)
SELECT topping_name AS most_common_exclusion FROM c ORDER BY n DESC, topping_id LIMIT 1
"""

TOPPING_PAIR_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, extras FROM customer_orders),
ids AS (SELECT DISTINCT rid, id FROM {id_rows('r', 'extras', 'rid')})
SELECT a.id AS topping_a, b.id AS topping_b, CAST(count(*) AS BIGINT) AS pizzas
FROM ids a JOIN ids b ON a.rid = b.rid AND a.id < b.id
GROUP BY a.id, b.id
"""

STANDARD_INGREDIENTS_SQL = f"""
WITH n AS {id_rows('pizza_recipes', 'toppings', 'pizza_id')},
named AS (
  SELECT pn.pizza_name, n.id, t.topping_name
  FROM n LEFT JOIN pizza_names pn ON pn.pizza_id = n.pizza_id
  LEFT JOIN pizza_toppings t ON t.topping_id = n.id
)
SELECT pizza_name, string_agg(topping_name, ',' ORDER BY id) AS standard_ingredients
FROM named GROUP BY pizza_name
"""
