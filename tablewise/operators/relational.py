"""Relational building blocks the analyses share.

Each one is a composition of DataFrame operators chosen to survive skew: a
single customer or courier may hold a large share of all rows, so nothing
here ranks raw rows inside one window partition.  Extremes per group are
found with a partial aggregate and joined back on (group, value), which
spreads even a hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import id_pieces
from tablewise.sources.store import cut_lineage


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Grouped results treat NULL as a group of its own; joining them back to
    their rows needs this null-safe equality.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def rows_at_extreme(
    df: DataFrame, group: Sequence[str], value: str, largest: bool = False
) -> DataFrame:
    """Rows whose ``value`` equals the least (or greatest) of their group, ties kept.

    NULL values never win; NULL group keys form one group.  The extreme is a
    partial aggregate, joined back on (group, value).
    """
    agg = F.max(value) if largest else F.min(value)
    best = df.where(F.col(value).isNotNull()).groupBy(*group).agg(agg.alias(value))
    return join_null_safe(df, best, [*group, value], "left_semi")


def top_one(df: DataFrame, score: str, tie_break: Sequence[str]) -> DataFrame:
    """The single row with the highest ``score``; ties go to the lowest ``tie_break``.

    Planned as ``TakeOrderedAndProject``: each partition keeps its best row
    and only those meet in one task.
    """
    order = [F.col(score).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    return df.orderBy(*order).limit(1)


def in_sorted_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with the part they fall into and their place in it, both from 0, in ascending ``order`` (NULLs first).

    Spark takes the borders of the parts from a sample of all ``order`` columns, so
    neither an outlying value nor one that most rows share fills a single part.  The
    rows are written down once: whoever reads them later sees the same parts.
    """
    placed = df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # The upper bits of this number are the task that sorted the row, the lower 33 its place there.
    placed = cut_lineage(placed.withColumn("__id", F.monotonically_increasing_id()))
    return placed.withColumns(
        {"__part": F.shiftright("__id", 33), "__place": F.col("__id").bitwiseAND((1 << 33) - 1)}
    ).drop("__id")


def number_rows(df: DataFrame, order: Sequence[str], name: str = "record_id") -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order`` (NULLs first).

    A row's number is its place in its sorted part, moved on by the rows of all
    earlier parts.  Identical rows take consecutive numbers.
    """
    placed = in_sorted_parts(df, order)
    before = Window.orderBy("__of_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(F.col("__part").alias("__of_part"))
        .agg(F.count("*").alias("__n"))
        .select("__of_part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    return (
        placed.join(F.broadcast(offsets), F.col("__part") == F.col("__of_part"))  # one row a task
        .withColumn(name, F.col("__offset") + F.col("__place") + 1)
        .drop("__part", "__of_part", "__place", "__offset")
    )


def explode_id_list(
    df: DataFrame, list_col: str, id_name: str = "topping_id", position_name: str | None = None
) -> DataFrame:
    """One row per id piece of ``list_col``, repeats kept.

    Pieces are split at commas and trimmed; pieces of ASCII digits become
    ids, others are dropped.  With ``position_name`` the 1-based index of the
    piece in its text (dropped pieces counted) is kept too.
    """
    pos = "__pos"
    exploded = df.select("*", F.posexplode(id_pieces(list_col)).alias(pos, "__piece"))
    exploded = exploded.where(F.col("__piece").rlike(r"^[0-9]+$"))
    exploded = exploded.withColumn(id_name, F.col("__piece").try_cast("int")).where(
        F.col(id_name).isNotNull()
    )
    if position_name:
        exploded = exploded.withColumn(position_name, (F.col(pos) + 1).cast("int"))
    return exploded.drop(pos, "__piece")
