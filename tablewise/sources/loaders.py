"""Load jobs: raw files in, stored tables out, byte for byte.

Each raw file is read with its declared schema and stored under its own
name, replacing any earlier load.  Nothing is trimmed, filtered or merged:
the spellings NULL, '' and 'null' stay distinct for the cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources import schemas
from tablewise.sources.readers import read_table
from tablewise.sources.store import store_table


def load_tables(
    spark: SparkSession, root: str, names: list[str], store: str | None = None
) -> DataFrame:
    """Store each raw table of ``names`` and return (table_name, row_count) of what was stored.

    Row counts are taken from the stored tables, so they prove what landed.
    """
    counts = []
    for name in names:
        stored = store_table(read_table(spark, root, name), name, root, store)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def load_loyalty_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store purchases, menu and members from ``root``."""
    return load_tables(spark, root, list(schemas.LOYALTY_TABLES), store)


def load_delivery_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the six delivery tables from ``root``."""
    return load_tables(spark, root, list(schemas.DELIVERY_TABLES), store)
