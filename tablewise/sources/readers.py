"""Readers for the raw tables.

A source root is a folder holding one Parquet file (or folder) per table,
named ``<table>.parquet``.  Readers apply the declared schema, so Parquet
column pruning and predicate pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the raw tables of one source root.

    ``Tables(spark, root).purchases`` is the ``purchases`` DataFrame; nothing
    is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
