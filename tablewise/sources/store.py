"""Stored tables: write a DataFrame as a named table and read it back.

Tables live under a *store root*: by default the session's
``spark.sql.warehouse.dir``, or any shared folder the caller passes.  Each load
writes a new version into a folder of its own and then *publishes* it by adding
one row that names it to the table's log.  Readers take the version published
last, so a load that stops halfway changes nothing, and whoever still reads an
older version keeps it.  Tables made from different source folders lie apart.

Tables that belong together can share one version, so that readers never see
the new one of them beside the old other.  A *ledger* instead grows by parts: each
part is published once and never changes.

Older versions are never removed here; delete them once nobody reads them.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version string, published long"


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder stored tables go to: ``root`` if given, else the warehouse."""
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(source: str) -> str:
    """A short name for a source folder."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def table_location(spark: SparkSession, name: str, source: str, root: str | None = None) -> str:
    """The folder of table ``name`` made from ``source``: its log and its versions."""
    return f"{store_root(spark, root)}/{name}-{source_tag(source)}"


def _publish(spark: SparkSession, home: str, version: str, **more: str) -> None:
    """Name a complete version in the table's log."""
    row = {"version": version, **more}
    spark.range(1).coalesce(1).select(
        *[F.lit(v).alias(k) for k, v in row.items()], F.lit(time.time_ns()).cast("long").alias("published")
    ).write.mode("append").parquet(f"{home}/log")


def store_table(df: DataFrame, name: str, source: str, root: str | None = None) -> DataFrame:
    """Publish the rows of ``df`` as the new version of table ``name`` and return it read back."""
    return store_together({"": df}, name, source, root)[""]


def store_together(
    tables: dict[str, DataFrame], name: str, source: str, root: str | None = None
) -> dict[str, DataFrame]:
    """Publish several tables as one new version of ``name`` and return them read back."""
    spark = next(iter(tables.values())).sparkSession
    home = table_location(spark, name, source, root)
    version = f"v-{uuid.uuid4().hex}"
    for member, df in tables.items():
        df.write.parquet(f"{home}/{version}/{member}")
    _publish(spark, home, version)
    return {m: spark.read.schema(df.schema).parquet(f"{home}/{version}/{m}") for m, df in tables.items()}


def read_stored(
    spark: SparkSession, name: str, source: str, root: str | None = None, member: str = ""
) -> DataFrame | None:
    """The version of table ``name`` published last; None before the first.

    ``member`` picks one of several tables stored together.
    """
    home = table_location(spark, name, source, root)
    if not parquet_exists(spark, f"{home}/log"):
        return None
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{home}/log")
    last = log.orderBy(F.desc("published"), "version").first()
    return spark.read.parquet(f"{home}/{last['version']}/{member}") if last else None


def ledger_parts(spark: SparkSession, name: str, source: str, root: str | None = None) -> dict[str, str]:
    """The parts of ledger ``name`` with the folder of each, in ascending order."""
    home = table_location(spark, name, source, root)
    if not parquet_exists(spark, f"{home}/log"):
        return {}
    # Of two jobs that add a part at the same time, the first to publish it counts.
    first = F.min(F.struct("published", "version"))["version"].alias("version")
    log = spark.read.schema(f"part string, {LOG_SCHEMA}").parquet(f"{home}/log")
    return {r["part"]: f"{home}/{r['version']}" for r in log.groupBy("part").agg(first).orderBy("part").collect()}


def append_part(df: DataFrame, name: str, part: str, source: str, root: str | None = None) -> None:
    """Add ``df`` to ledger ``name`` as its part ``part``, which must be new; other parts stay untouched."""
    home = table_location(df.sparkSession, name, source, root)
    version = f"v-{uuid.uuid4().hex}"
    df.write.parquet(f"{home}/{version}")
    _publish(df.sparkSession, home, version, part=part)


def read_ledger(
    spark: SparkSession, name: str, schema: StructType, source: str, root: str | None = None
) -> DataFrame:
    """All parts of ledger ``name``; without rows before the first."""
    folders = ledger_parts(spark, name, source, root).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """Whether there are Parquet files at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder that ``spark.checkpoint.dir`` names: the same in every session."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the cluster names it.

    Uses the context's checkpoint dir or ``spark.checkpoint.dir``.  Only a
    local-mode session without either gets a fresh temporary folder, since a
    machine-local folder is unusable by executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = configured_checkpoint_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="tablewise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
