"""Hadoop file system helpers for small control files and folders on HDFS, S3, local disk, etc."""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded file URI from Spark into a path."""
    return unquote(uri)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def make_unique_folder(
    spark: SparkSession, parent: str, prefix: str, *, temporary: bool
) -> str:
    """Create a uniquely named folder. If ``temporary``, delete it when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    if temporary:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist yet."""
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"cannot rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that the caller created earlier in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(f"there is no file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create_bytes(spark, path, text.encode("utf-8"))


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def parent_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent folder of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def can_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system for ``path`` supports native concat, as HDFS does."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat_files(spark: SparkSession, sources: Sequence[str], path: str) -> bool:
    """Natively concatenate files from one folder, in order. Return ``False`` if concat fails.

    Concat may delete the sources, so the caller must have created them earlier in this run.
    """
    temp_path = f"{posixpath.dirname(sources[0])}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    # HDFS rejects empty sources. Use an empty target: some file systems append, others overwrite.
    non_empty_paths = [
        resolve_hadoop_path(spark, source)[1]
        for source in sources
        if total_bytes(spark, source)
    ]
    path_array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(non_empty_paths)
    )
    for i, source_path in enumerate(non_empty_paths):
        path_array[i] = source_path
    fs.create(hadoop_path).close()
    try:
        fs.concat(hadoop_path, path_array)
    except (Py4JJavaError, PySparkException) as error:
        logger.warning("the store did not join the parts of %s: %s", path, error)
        return False
    move(spark, temp_path, path)
    return True


def join_files(spark: SparkSession, sources: Iterable[str], path: str) -> None:
    """Concatenate ``sources`` in order by copying their bytes, creating ``path`` atomically."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as output_stream:
        for source in sources:
            fs, hadoop_path = resolve_hadoop_path(spark, source)
            with closing(fs.open(hadoop_path)) as input_stream:
                copy_bytes(input_stream, output_stream, 1 << 20)
    move(spark, temp_path, path)
