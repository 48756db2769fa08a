"""Helpers to compare a DataFrame with reference SQL run by DuckDB.

Used by the test suite: each analysis states its result twice, as a
DataFrame plan and as plain SQL, and the two must agree as bags of rows
with the same column names and comparable types.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

from tablewise.sources import schemas

# DuckDB type names that correspond to each Spark simple type name.
_TYPE_MATCH = {
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "double": {"DOUBLE"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "timestamp_ntz": {"TIMESTAMP"},
    "boolean": {"BOOLEAN"},
}


def duckdb_connection(root: str):
    """A DuckDB connection with one view per raw table under ``root``."""
    import duckdb

    con = duckdb.connect()
    for name in schemas.RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if hasattr(v, "as_tuple"):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare_with_sql(df: DataFrame, con, sql: str) -> list[str]:
    """Differences between ``df`` and ``sql``: schema and bag of rows; empty when equal."""
    problems = []
    rel = con.sql(sql)
    sql_cols = rel.columns
    sql_types = [str(t) for t in rel.types]
    spark_cols = df.columns
    if spark_cols != sql_cols:
        problems.append(f"columns differ: {spark_cols} vs {sql_cols}")
        return problems
    for field, st in zip(df.schema.fields, sql_types):
        name = field.dataType.simpleString()
        if name.startswith("decimal"):
            if st.replace(" ", "") != name.upper().replace(" ", ""):
                problems.append(f"type of {field.name}: {name} vs {st}")
        elif name in _TYPE_MATCH and st not in _TYPE_MATCH[name]:
            problems.append(f"type of {field.name}: {name} vs {st}")
    spark_rows = bag(tuple(r) for r in df.collect())
    sql_rows = bag(rel.fetchall())
    if spark_rows != sql_rows:
        only_spark = spark_rows - sql_rows
        only_sql = sql_rows - spark_rows
        problems.append(
            f"rows differ: {sum(only_spark.values())} only in Spark, {sum(only_sql.values())} only in SQL; "
            f"e.g. spark={sorted(only_spark, key=_key)[:3]} sql={sorted(only_sql, key=_key)[:3]}"
        )
    return problems
