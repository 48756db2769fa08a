"""Customer profiles of the restaurant and what joining the loyalty scheme changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.readers import Tables
from tablewise.sources.store import store_together

#: Days before and after joining that are compared.
COMPARED_DAYS = 90
POINTS_PER_UNIT = 10
BONUS_PRODUCT = 1
#: Stored tables of the profile refresh.
PROFILES = "loyalty_profiles"


def join_dates(members: DataFrame) -> DataFrame:
    """The first known join date of every member."""
    return members.where("customer_id is not null").groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def split_purchases(purchases: DataFrame, menu: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable purchases with their price, and unusable ones unchanged.

    A purchase is unusable without a customer, a date or a product that is on the menu.
    """
    listed = menu.select(F.col("product_id").alias("__listed"), "price")
    looked_up = purchases.join(listed, F.col("product_id") == F.col("__listed"), "left")
    usable = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("__listed").isNotNull()
    return looked_up.where(usable).drop("__listed"), looked_up.where(~usable).select(*purchases.columns)


def loyalty_profiles(usable: DataFrame, members: DataFrame) -> DataFrame:
    """One row per customer who bought something or signed up.

    Purchases are added up by day and product once; both the visits and the favourite
    product come from those sums.
    """
    sums = usable.groupBy("customer_id", "order_date", "product_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("amount")
    )
    points = F.col("amount") * F.when(F.col("product_id") == BONUS_PRODUCT, 2 * POINTS_PER_UNIT).otherwise(POINTS_PER_UNIT)
    by_product = (
        sums.groupBy("customer_id", "product_id")
        .agg(F.sum("items").alias("items"), F.sum("amount").alias("amount"), F.sum(points).alias("points"))
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("items"),
            F.sum("amount").alias("amount"),
            F.sum("points").alias("points"),
            # Of equal counts the lowest id wins.
            F.min(F.struct((-F.col("items")).alias("n"), "product_id"))["product_id"].alias("favorite_product"),
        )
    )
    by_day = (
        sums.groupBy("customer_id", "order_date")
        .agg(F.lit(1).alias("one"))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_visit"),
            F.max("order_date").alias("last_visit"),
            F.count("*").alias("visit_days"),
        )
    )
    whole: list[Column] = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visit_days", "items", "amount", "points")]
    return (
        by_product.join(by_day, "customer_id")
        .join(join_dates(members), "customer_id", "full")
        .select("customer_id", "join_date", "first_visit", "last_visit", *whole, "favorite_product")
    )


def joining_effect(members: DataFrame, purchases: DataFrame, menu: DataFrame, days: int = COMPARED_DAYS) -> DataFrame:
    """Visits and spending of members in the days before and after joining, by month of joining.

    Only members count whose days all lie within the time that purchases cover.
    """
    covered = purchases.agg(F.min("order_date").alias("from_day"), F.max("order_date").alias("to_day"))
    joined = (
        join_dates(members)
        .crossJoin(F.broadcast(covered))
        .where((F.date_sub("join_date", days) >= F.col("from_day")) & (F.date_add("join_date", days - 1) <= F.col("to_day")))
        .select("customer_id", "join_date")
    )
    visits = (
        purchases.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.sum("price").alias("spent"))
    )
    since = F.datediff("day", "join_date")
    before, after = since.between(-days, -1), since.between(0, days - 1)
    per_member = (
        joined.join(visits, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            F.count_if(before).alias("visits_before"),
            F.count_if(after).alias("visits_after"),
            F.sum(F.when(before, F.col("spent"))).alias("spend_before"),
            F.sum(F.when(after, F.col("spent"))).alias("spend_after"),
        )
    )
    figures = ["visits_before", "visits_after", "spend_before", "spend_after"]
    return per_member.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count("*").alias("members"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures]
    )


# ---------------------------------------------------------------- jobs


def refresh_loyalty_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store profiles and quarantined purchases, published together, and return the stored profiles."""
    t = Tables(spark, root)
    usable, unusable = split_purchases(t.purchases, t.menu)
    tables = {"profiles": loyalty_profiles(usable, t.members), "quarantine": unusable}
    return store_together(tables, PROFILES, root, store)["profiles"]


def joining_effect_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return joining_effect(t.members, t.purchases, t.menu)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).

REFRESH_LOYALTY_PROFILES_SQL = """
WITH u AS (
  SELECT * FROM purchases JOIN menu USING (product_id) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
fav AS (
  SELECT customer_id, product_id FROM u GROUP BY customer_id, product_id
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) = 1
),
b AS (
  SELECT customer_id, min(order_date) AS first_visit, max(order_date) AS last_visit,
    count(DISTINCT order_date) AS visit_days, count(*) AS items, sum(price) AS amount,
    sum(price * if(product_id = 1, 20, 10)) AS points
  FROM u GROUP BY customer_id
),
j AS (SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id)
SELECT customer_id, join_date, first_visit, last_visit, CAST(coalesce(visit_days, 0) AS BIGINT) AS visit_days,
  CAST(coalesce(items, 0) AS BIGINT) AS items, CAST(coalesce(amount, 0) AS BIGINT) AS amount,
  CAST(coalesce(points, 0) AS BIGINT) AS points, fav.product_id AS favorite_product
FROM b FULL JOIN j USING (customer_id) LEFT JOIN fav USING (customer_id)
"""

JOINING_EFFECT_SQL = """
WITH j AS (SELECT customer_id, min(join_date) AS d FROM members GROUP BY customer_id),
k AS (
  SELECT * FROM j WHERE d - 90 >= (SELECT min(order_date) FROM purchases)
    AND d + 89 <= (SELECT max(order_date) FROM purchases)
),
p AS (
  SELECT k.customer_id, order_date, order_date < d AS early, price
  FROM k JOIN purchases USING (customer_id) LEFT JOIN menu USING (product_id)
  WHERE order_date BETWEEN d - 90 AND d + 89
),
c AS (
  SELECT customer_id, count(DISTINCT order_date) FILTER (early) AS vb, count(DISTINCT order_date) FILTER (NOT early) AS va,
    sum(price) FILTER (early) AS sb, sum(price) FILTER (NOT early) AS sa
  FROM p GROUP BY customer_id
)
SELECT CAST(date_trunc('month', d) AS DATE) AS join_month, count(*) AS members,
  CAST(coalesce(sum(vb), 0) AS BIGINT) AS visits_before, CAST(coalesce(sum(va), 0) AS BIGINT) AS visits_after,
  CAST(coalesce(sum(sb), 0) AS BIGINT) AS spend_before, CAST(coalesce(sum(sa), 0) AS BIGINT) AS spend_after
FROM k LEFT JOIN c USING (customer_id) GROUP BY 1
"""
