"""Avro and Parquet datasets, read with the schema embedded in their files."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lakecensus.sources.avro_schemas import UnreadableDataset, merged_avro_schema

# Use the Avro class name because not every Spark distribution registers the short name.
_DATA_SOURCES = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "parquet": "parquet",
}
FILE_TYPES = tuple(_DATA_SOURCES)

# Spark error conditions for corrupt files, mismatched formats and unsupported layouts.
_READ_ERROR_CONDITIONS = (
    "CANNOT_MERGE_SCHEMAS",
    "CANNOT_READ_FILE_FOOTER",
    "COLUMN_ALREADY_EXISTS",
    "CONFLICTING_DIRECTORY_STRUCTURES",
    "CONFLICTING_PARTITION_COLUMN_NAMES",
    "FAILED_READ_FILE",
    "PARQUET_TYPE_",
    "UNABLE_TO_INFER_SCHEMA",
)


class UnknownFileType(ValueError):
    """Raised when the format name is not exactly ``avro`` or ``parquet``."""


def _data_source(file_type: str | None) -> str:
    if file_type not in FILE_TYPES:
        raise UnknownFileType(
            f"file type must be one of {FILE_TYPES}, not {file_type!r}"
        )
    return _DATA_SOURCES[file_type]


def dataset_reader(spark: SparkSession, file_type: str) -> DataFrameReader:
    """Return a DataFrameReader for one of the ``FILE_TYPES``."""
    return spark.read.format(_data_source(file_type))


def read_dataset(
    spark: SparkSession, file_type: str, path: str | None, *, merge_schemas: bool = True
) -> DataFrame:
    """Load a file or folder. Missing paths and corrupt files raise instead of being skipped.

    With ``merge_schemas``, all file schemas are read in parallel so that fields present in only
    some files are included. Disable it for folders known to have a single schema.
    """
    reader = dataset_reader(spark, file_type).option("ignoreCorruptFiles", False)
    if not (path or "").strip():
        raise FileNotFoundError("the dataset has no path")
    try:
        if file_type == "avro":
            file_uris = sorted(reader.schema("_unused INT").load(path).inputFiles())
            reader.schema(
                merged_avro_schema(spark, file_uris if merge_schemas else file_uris[:1])
            )
        return reader.load(path, mergeSchema=merge_schemas)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"there is no dataset at {path}") from error
        raise


def get_read_error_cause(
    error: Exception, scratch_folders: Sequence[str] = ()
) -> str | None:
    """Return the root cause of a dataset read error, or ``None`` for any other error.

    Errors are classified by Spark error condition and cause class, never by message text.
    Files under ``scratch_folders`` are internal to the job and do not count as datasets.
    """
    if isinstance(error, UnreadableDataset):
        return str(error)
    causes = list(_iter_causes(error))
    if any(_is_java_instance(cause, "java.lang.Error") for cause in causes):
        return None
    for cause in causes:
        if _is_java_instance(cause, "org.apache.spark.SparkThrowable"):
            file_path = cause.getMessageParameters().getOrDefault("path", "")
            is_scratch = any(
                posixpath.basename(folder) in file_path for folder in scratch_folders
            )
            if (cause.getCondition() or "").startswith(
                _READ_ERROR_CONDITIONS
            ) and not is_scratch:
                return causes[-1].toString()
    return None


def _iter_causes(error: Exception) -> Iterator:
    is_py4j_error = isinstance(error, Py4JJavaError)
    cause = error.java_exception if is_py4j_error else getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _is_java_instance(java_object, class_name: str) -> bool:
    return java_object.getClass().forName(class_name).isInstance(java_object)


def limit_to_leading_files(df: DataFrame, num_rows: int) -> DataFrame:
    """Filter a loaded dataset to the files that contain its first ``num_rows`` rows.

    A limit inside a larger plan still launches a task for every file. Calling ``take`` on just the
    file paths stops scanning once enough rows have been found.
    """
    file_path = df.metadataColumn("_metadata")["file_path"]
    return df.filter(
        file_path.isin({row[0] for row in df.select(file_path).take(num_rows)})
    )


def write_dataset(df: DataFrame, file_type: str, path: str) -> None:
    """Write a DataFrame to a new dataset folder."""
    df.write.format(_data_source(file_type)).save(path)
