"""Shared streaming utilities: checkpointing, deduplication, a file source and backfills."""

from __future__ import annotations

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lakecensus.sources import files
from lakecensus.sources.workspace import scratch_scope, session_defaults

# Caps the micro-batch size, which limits the work to redo after an interruption.
MAX_BATCH_FILES = 512
# By default, the file source skips files over a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"
# Minimum batch count for a backfill's second run, and the file count for a small table's copy.
_BACKFILL_BATCHES = 2
_COPY_FILES = 8
# These jobs accept arbitrarily late records, so their state is large and is kept on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and result in ``folder``.

    A new instance on the same folder resumes from the checkpoint. Spark may replay a batch after
    a restart, so ``store`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.progress_folder = f"{folder}/progress"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run every ``interval`` (e.g. "1 minute") if set."""

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch, batch_no)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.progress_folder)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        with session_defaults(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame, such as stateful operations."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Apply one prepared micro-batch to the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored batch."""


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each distinct key once, in its first batch, with ``agg_exprs`` computed for that batch.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas aggregation
    combines them map-side. In a stream, ``current_timestamp`` is the batch start time and is
    restored on replay, so a key is new if and only if it has been seen with a single timestamp.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(expr("min(_batch) = max(_batch) AS _is_new"), *agg_exprs)
        .filter("_is_new")
        .drop("_is_new")
    )


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_BATCH_FILES,
    name_pattern: str = "*",
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        pathGlobFilter=name_pattern,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.parquet(folder)


def backfill(job: StreamJob, path: str, schema: StructType) -> DataFrame:
    """Run ``job`` over an existing Parquet table in several batches and return its result.

    Files are read in place. If there are too few to batch, a repartitioned copy is kept in the
    job's folder until the backfill completes. Calling this again resumes an interrupted backfill.
    A job is backfilled only once; later calls just return the result. Use ``start`` for new files.
    """
    spark = job.spark
    copy_path = f"{job.folder}/history"
    marker_path = f"{job.folder}/_backfilled"
    if files.exists(spark, marker_path):
        return job.read()
    df = spark.read.schema(schema).parquet(path)
    needs_copy = (
        not files.exists(spark, copy_path) and len(df.inputFiles()) <= _BACKFILL_BATCHES
    )
    if needs_copy:
        staging_dir = files.make_unique_folder(
            spark, job.folder, "draft", temporary=True
        )
        df.repartition(_COPY_FILES).write.mode("append").parquet(staging_dir)
        files.move(spark, staging_dir, copy_path)
    _stream_folder(job, copy_path if files.exists(spark, copy_path) else path, schema)
    files.create_text(spark, marker_path, path)
    if needs_copy:
        files.remove(spark, copy_path)
    return job.read()


def _stream_folder(job: StreamJob, folder: str, schema: StructType) -> None:
    """Run ``job`` over ``folder``. A new job starts with one file to fail fast on bad config."""
    spark = job.spark
    file_uris = spark.read.schema(schema).parquet(folder).inputFiles()
    if not files.exists(spark, job.progress_folder):
        file_glob = re.sub(
            r"(\W)", r"\\\1", unquote(posixpath.basename(min(file_uris)))
        )
        job.start(
            file_stream(spark, folder, schema, name_pattern=file_glob)
        ).awaitTermination()
    files_per_batch = min(max(len(file_uris) // _BACKFILL_BATCHES, 1), MAX_BATCH_FILES)
    job.start(file_stream(spark, folder, schema, files_per_batch)).awaitTermination()
