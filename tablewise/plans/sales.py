"""The restaurant's monthly sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.sources.readers import Tables


def monthly_menu_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items, revenue and buyers per month and product, per month, and over everything.

    Sales are first added up by month, product and customer.  Of each customer's rows,
    the first in a month stands for a buyer of that month and the first of all for a
    buyer overall.  Buyers of every level are then plain counts by month and product,
    so few rows are left when the menu gives them names and prices.
    """
    month = F.trunc("order_date", "month").alias("sales_month")
    by_customer = (
        purchases.where("order_date is not null")
        .join(F.broadcast(menu.select("product_id")), "product_id", "left_semi")
        .groupBy(month, "product_id", "customer_id")
        .agg(F.count("*").alias("items"))
    )
    before = F.lag("sales_month").over(Window.partitionBy("customer_id").orderBy("sales_month", "product_id"))
    named = F.col("customer_id").isNotNull()
    monthly = (
        by_customer.withColumn("before", before)
        .groupBy("sales_month", "product_id")
        .agg(
            F.sum("items").alias("items"),
            F.count("customer_id").alias("of_product"),
            F.count_if(named & ~F.col("before").eqNullSafe(F.col("sales_month"))).alias("of_month"),
            F.count_if(named & F.col("before").isNull()).alias("of_all"),
        )
        .join(menu.select("product_id", "product_name", "price"), "product_id")
    )
    keys = ["level", "sales_month", "product_id", "product_name"]

    def level(name: str, *kept: str):
        shown = [(F.col(k) if k in kept else F.lit(None)).alias(k) for k in keys[1:]]
        return F.struct(F.lit(name).alias("level"), *shown, F.col(f"of_{name}").alias("customers"))

    levels = F.array(level("product", *keys), level("month", "sales_month"), level("all"))
    totals = (
        monthly.select(F.explode(levels).alias("l"), "items", (F.col("items") * F.col("price")).alias("revenue"))
        .groupBy(*[F.col(f"l.{k}").alias(k) for k in keys])
        .agg(
            F.sum("items").alias("items"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
            F.sum("l.customers").alias("customers"),
        )
    )
    last = Window.partitionBy("level", "product_id").orderBy("sales_month")
    follows = F.lag("sales_month").over(last) == F.add_months("sales_month", -1)
    return totals.withColumn("revenue_change", F.when(follows, F.col("revenue") - F.lag("revenue").over(last)))


# ---------------------------------------------------------------- jobs


def monthly_menu_sales_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_menu_sales(t.purchases, t.menu)


# ---------------------------------------------------------------- reference SQL

MONTHLY_MENU_SALES_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, product_id AS p, product_name AS name, price, customer_id
  FROM purchases JOIN menu USING (product_id) WHERE order_date IS NOT NULL
),
g AS (
  SELECT CASE grouping(m, p) WHEN 0 THEN 'product' WHEN 1 THEN 'month' ELSE 'all' END AS level, m, p, name,
    count(*) AS items, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue, count(DISTINCT customer_id) AS customers
  FROM s GROUP BY GROUPING SETS ((m, p, name), (m), ()) HAVING count(*) > 0
)
SELECT g.level, g.m AS sales_month, g.p AS product_id, g.name AS product_name, g.items, g.revenue, g.customers,
  g.revenue - before.revenue AS revenue_change
FROM g LEFT JOIN g before ON g.level = before.level AND g.p IS NOT DISTINCT FROM before.p
  AND before.m = g.m - INTERVAL 1 MONTH
"""
