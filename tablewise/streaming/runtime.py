"""Where streaming jobs keep their state, and how they are run.

Every streaming job owns one *stream folder* holding its checkpoint (offsets,
commits and state store) next to the table it writes.  Keeping the two side by
side means a restart always resumes the output it belongs to.  The folder lives
under ``spark.sql.streaming.checkpointLocation`` when the cluster names one,
else under the folder in ``spark.checkpoint.dir``, so a new session finds the
state of the last one, and its name carries a
digest of the source folder so that streams over different sources never mix.

Jobs either run until the data available at start is consumed
(``trigger=None``; the batch-like mode used by scheduled refreshes and tests)
or keep running with any trigger the caller passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewise.sources import schemas
from tablewise.sources.readers import table_path
from tablewise.sources.store import (
    checkpoint_dir,
    configured_checkpoint_dir,
    parquet_exists,
    source_tag,
)


def stream_home(spark: SparkSession, store: str | None = None) -> str:
    """Root folder of all stream folders."""
    if store:
        return store.rstrip("/")
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    # Spark gives each session a new folder below spark.checkpoint.dir; state must outlive it.
    shared = configured or configured_checkpoint_dir(spark) or checkpoint_dir(spark)
    return shared.rstrip("/") if configured else f"{shared.rstrip('/')}/streams"


def stream_folder(spark: SparkSession, name: str, source_root: str, store: str | None = None) -> str:
    """The folder of stream ``name`` reading from ``source_root``."""
    return f"{stream_home(spark, store)}/{name}-{source_tag(source_root)}"


def read_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw table ``name`` under ``root`` as a file stream with its declared schema.

    New Parquet files that appear under the table's location are picked up
    by later micro-batches; ``max_files_per_trigger`` bounds each batch.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern that only matches itself, the path may be one Parquet file or a folder of them.
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer``; with no trigger, process what is available and wait for it.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, for
    instance ``{"processingTime": "1 minute"}``; the query is then returned
    running.
    """
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(**trigger).start()


def batch_log_writer(path: str, *folders: str):
    """A ``foreachBatch`` function storing each micro-batch under ``batch_id=<id>``.

    Rows lie in a folder for each value of the columns ``folders``, if any are named.

    A replayed micro-batch (after a restart between writing and committing)
    overwrites its own folder, so the log holds every batch exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(*folders).parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch log, with their ``batch_id``; empty before the first batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    if not parquet_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)
