"""Copies of the loyalty tables for people who must not learn who the customers are."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.readers import Tables
from tablewise.sources.store import store_together

SHARED = "shared_loyalty"
WALK_IN = "GUEST"


def customer_code(customer_id: Column, key: str) -> Column:
    """A code for a card number that only holders of ``key`` can work out; walk-ins and NULL stay.

    The hash is taken twice, the key before the number each time, so that a code cannot
    be carried on to that of a longer number.
    """
    once = F.sha2(F.concat(F.lit(key), customer_id), 256)
    return F.when(customer_id == WALK_IN, customer_id).otherwise(F.sha2(F.concat(F.lit(key), once), 256))


def with_codes(table: DataFrame, key: str) -> DataFrame:
    """``table`` with codes for card numbers, in an order that tells nothing of the one before."""
    coded = table.withColumn("customer_id", customer_code(F.col("customer_id"), key))
    return coded.repartition(*coded.columns).sortWithinPartitions(*coded.columns)


# ---------------------------------------------------------------- jobs


def share_loyalty_data(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store shared purchases and members with the same codes, published together; returns the purchases.

    The key is made for this run and kept nowhere, so nobody can look a number up later.
    """
    t, key = Tables(spark, root), secrets.token_hex(32)
    tables = {name: with_codes(t.get(name), key) for name in ("purchases", "members")}
    return store_together(tables, SHARED, root, store)["purchases"]
