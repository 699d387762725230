"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakecensus.sources import files

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakecensus-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder for intermediate data, deleted on exit since it may hold personal data."""
    parent = f"{shared_folder(spark)}/lakecensus/scratch"
    folder = files.make_unique_folder(spark, parent, prefix, temporary=True)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Sequence[str]]:
    """Track the scratch folders created inside the block and delete them when it exits."""
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield folders
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            files.remove(spark, folder)


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Create a persistent folder for a job with no configured output path."""
    parent = f"{shared_folder(spark)}/lakecensus/output"
    return files.make_unique_folder(spark, parent, prefix, temporary=False)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a shared scratch folder as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics and allows column pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
