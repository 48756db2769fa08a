"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    ``root`` is the smallest node that can be reached.  Each pass points every
    node at its smallest neighbour, follows the pointers a few steps, and keeps
    only the links that still join different roots, so a chain shrinks by a
    factor each time.  Neighbours are only ever reduced to a minimum, so a node
    with very many links loads no task.
    """
    open_links = staged(links.where("a != b").select("a", "b").distinct())
    labels = open_links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("root", F.col("node"))
    while not open_links.isEmpty():
        both = open_links.unionAll(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        point = staged(
            both.groupBy(F.col("a").alias("from")).agg(F.least("from", F.min("b")).alias("to"))
        )
        for _ in range(2):
            point = staged(_follow(point, point))
        open_links = staged(
            _rename(_rename(open_links, "a", point), "b", point).where("a != b").distinct()
        )
        labels = staged(_rename(labels, "root", point))
    return labels


def _follow(point: DataFrame, then: DataFrame) -> DataFrame:
    return _rename(point, "to", then)


def _rename(table: DataFrame, column: str, point: DataFrame) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by what they point to."""
    to = point.select(F.col("from").alias("_from"), F.col("to").alias("_to"))
    return table.join(to, table[column] == to["_from"], "left").select(
        *[
            F.coalesce("_to", table[c]).alias(c) if c == column else table[c]
            for c in table.columns
        ]
    )
