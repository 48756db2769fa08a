"""What customers write in their ratings, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import round_ratio
from tablewise.functions.sqltext import missing, rounded
from tablewise.plans.orders import order_status, order_times
from tablewise.sources.readers import Tables
from tablewise.sources.store import cut_lineage

LOW_RATING_MAX = 2
REORDER_DAYS = 60
OUTCOMES = ["undelivered", "low", "good", "unrated"]
#: Letters with their combining marks; an apostrophe joins them if a letter follows.
WORD = r"\p{L}[\p{L}\p{M}]*+(?:['’]\p{L}[\p{L}\p{M}]*+)*+"


def complaint_words(ratings: DataFrame) -> DataFrame:
    """Words that a larger share of comments on low ratings than of other comments holds.

    A comment counts once for each of its words.  ``lift`` says how many times as
    large the share is; NULL for words that only low ratings have.
    """
    low = F.col("rating") <= LOW_RATING_MAX
    comments = ratings.where(F.col("rating").between(1, 5) & F.col("comments").isNotNull())
    totals = comments.agg(F.count_if(low).alias("all_low"), F.count_if(~low).alias("all_other"))
    words = comments.select(
        "rating", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(WORD), F.lit(0)))).alias("word")
    )
    counted = words.groupBy("word").agg(F.count_if(low).alias("low_comments"), F.count_if(~low).alias("other_comments"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    # The shares are compared as products, without rounding.
    ahead = F.when(F.col("all_other") == 0, F.col("low_comments") > 0).otherwise(
        exact("low_comments", "all_other") > exact("other_comments", "all_low")
    )
    lift = F.when(
        F.col("other_comments") > 0,
        (F.col("low_comments") / F.col("all_low")) / (F.col("other_comments") / F.col("all_other")),
    )
    return (
        counted.crossJoin(F.broadcast(totals))
        .where(ahead)
        .select("word", "low_comments", "other_comments", lift.alias("lift"))
    )


def comment_length_by_rating(ratings: DataFrame) -> DataFrame:
    """Per rating given: ratings, those with a comment, and the comments' mean and greatest length in characters."""
    length = F.when(F.col("comments").rlike(r"\P{IsWhite_Space}"), F.length("comments"))
    return (
        ratings.select("rating", length.alias("length"))
        .groupBy("rating")
        .agg(
            F.count("*").alias("ratings"),
            F.count("length").alias("commented"),
            F.sum("length").alias("total"),
            F.max("length").alias("longest"),
        )
        .select("rating", "ratings", "commented", round_ratio("total", "commented").alias("avg_length"), "longest")
    )


def reorders_by_outcome(
    customer_orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame, days: int = REORDER_DAYS
) -> DataFrame:
    """Orders by how they went, and how many of them the customer followed by another within ``days``.

    Only orders that lie far enough back count.  A customer's next order is looked for
    among those of the same span of ``days``, or else is the first of the next span with
    any; so a customer with very many orders is spread over many tasks.
    """
    span = days * 86_400
    score = F.when(F.col("rating").between(1, LOW_RATING_MAX), 0).when(F.col("rating").between(LOW_RATING_MAX + 1, 5), 1)
    rated = ratings.groupBy("order_id").agg(F.min(score).alias("score"))
    outcome = (
        F.when(~F.coalesce("delivered", F.lit(False)), "undelivered")
        .when(F.col("score") == 0, "low")
        .when(F.col("score") == 1, "good")
        .otherwise("unrated")
    )
    orders = (
        order_times(customer_orders)
        .join(order_status(runner_orders), "order_id", "left")
        .join(rated, "order_id", "left")
        .withColumn("outcome", outcome)
    )
    # Orders of one moment share their next one.
    seconds = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), "order_time")
    moments = cut_lineage(
        orders.groupBy("customer_id", "order_time")
        .agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
        .withColumn("span", F.floor(seconds / span))
    )
    inside = Window.partitionBy("customer_id", "span").orderBy("order_time")
    first = moments.groupBy("customer_id", "span").agg(F.min("order_time").alias("t"))
    after = first.select("customer_id", "span", F.lead("t").over(Window.partitionBy("customer_id").orderBy("span")).alias("later"))
    limit = lambda t: F.col(t) + F.make_dt_interval(days=F.lit(days))
    last = moments.agg(F.max("order_time").alias("last"))
    counted = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n")) for o in OUTCOMES])
    return (
        moments.withColumn("next", F.lead("order_time").over(inside))
        .join(after, ["customer_id", "span"])
        .crossJoin(F.broadcast(last))
        .where(limit("order_time") <= F.col("last"))
        .select((F.coalesce("next", "later") <= limit("order_time")).alias("back"), F.inline(counted))
        .groupBy("outcome")
        .agg(F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("back"), F.col("n"))), F.lit(0)).alias("returned"))
        .where("orders > 0")
        .withColumn("share", F.col("returned") / F.col("orders"))
    )


# ---------------------------------------------------------------- jobs


def reorders_by_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reorders_by_outcome(t.customer_orders, t.runner_orders, t.ratings)


def complaint_words_job(spark: SparkSession, root: str) -> DataFrame:
    return complaint_words(Tables(spark, root).ratings)


def comment_length_by_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return comment_length_by_rating(Tables(spark, root).ratings)


# ---------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the raw tables (DuckDB dialect).

COMPLAINT_WORDS_SQL = r"""
WITH c AS (
  SELECT rating <= 2 AS low,
    list_distinct(regexp_extract_all(lower(comments), '\p{L}(?:[\p{L}\p{M}]|[''’]\p{L})*')) AS words
  FROM ratings WHERE rating BETWEEN 1 AND 5 AND comments IS NOT NULL
),
t AS (SELECT count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS o FROM c),
w AS (SELECT unnest(words) AS word, low FROM c),
n AS (SELECT word, count(*) FILTER (low) AS a, count(*) FILTER (NOT low) AS b FROM w GROUP BY word)
SELECT word, a AS low_comments, b AS other_comments,
  CASE WHEN b > 0 THEN (a / l) / (b / o) END AS lift
FROM n, t WHERE CASE WHEN o = 0 THEN a > 0 ELSE a * o > b * l END
"""

COMMENT_LENGTH_BY_RATING_SQL = f"""
WITH c AS (
  SELECT rating, CASE WHEN regexp_matches(comments, '[^\\s\\x{{0B}}\\x{{85}}\\x{{A0}}\\p{{Z}}]') THEN length(comments) END AS n
  FROM ratings
)
SELECT rating, count(*) AS ratings, count(n) AS commented, {rounded('sum(n)', 'count(n)')} AS avg_length,
  CAST(max(n) AS INTEGER) AS longest
FROM c GROUP BY rating
"""

REORDERS_BY_OUTCOME_SQL = f"""
WITH t AS (SELECT order_id, min(order_time) AS ts FROM customer_orders GROUP BY 1 HAVING ts IS NOT NULL),
o AS (SELECT DISTINCT customer_id, order_id, ts FROM customer_orders JOIN t USING (order_id) WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT order_id FROM runner_orders WHERE {missing('cancellation')}),
r AS (SELECT order_id, bool_or(rating IN (1, 2)) AS low, bool_or(rating IN (3, 4, 5)) AS good FROM ratings GROUP BY 1),
j AS (
  SELECT CASE WHEN d.order_id IS NULL THEN 'undelivered' WHEN low THEN 'low' WHEN good THEN 'good' ELSE 'unrated' END AS outcome,
    EXISTS (SELECT 1 FROM o x WHERE x.customer_id = o.customer_id AND x.ts > o.ts AND x.ts <= o.ts + INTERVAL 60 DAY) AS back
  FROM o LEFT JOIN d USING (order_id) LEFT JOIN r USING (order_id)
  WHERE ts + INTERVAL 60 DAY <= (SELECT max(ts) FROM o)
)
SELECT outcome, count(*) AS orders, count(*) FILTER (back) AS returned, count(*) FILTER (back) / count(*) AS share
FROM j GROUP BY outcome
"""
