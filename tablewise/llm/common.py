"""What the corpus operators share: words, document keys, bound values and staged tables.

A document's *key* is ``(doc_order, doc_sig)``: its id (null ids sort last) and
a hash of its text.  Rows that agree in both are copies of one document and get
the same result; equal ids with different texts stay apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.store import checkpoint_dir

#: White space between words, as a Java pattern: blank, tab, line and page breaks.
WHITE = r"[\x20\x09-\x0D]+"

#: Spark setting: a query's shuffle files go as soon as it has run.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

NULL_ID_ORDER = 2**63 - 1


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def doc_order(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID_ORDER)).alias("doc_order")


def doc_sig(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("doc_sig")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps reuse the rows instead of working them out again, and a lost
    executor costs nothing that is already written.  The files stay until the
    checkpoint folder is cleaned.
    """
    return staged_at(df)[0]


def staged_at(df: DataFrame) -> tuple[DataFrame, str]:
    """As ``staged``, with the new folder, for ``remove_staged`` once no step reads it any more."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path), path


def staged_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """As ``staged``, with the rows dealt out by ``keys``: joins on them then leave these rows where they are."""
    spark, name = df.sparkSession, f"staged_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(parts, *keys).write.bucketBy(parts, *keys)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        # Whole texts lie here while later steps run, so they are packed tighter than other stages.
        dealt.option("compression", "zstd").option("path", f"{checkpoint_dir(spark)}/{name}").saveAsTable(name)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name; the files lie outside the warehouse and stay
    return table


def remove_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``staged_at`` made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
