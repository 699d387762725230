"""Read and write CSV reports with a header row and all values quoted.

Sample values can contain quotes, delimiters, line breaks and surrounding whitespace. Spark's
defaults would trim them and escape with backslashes, so both reads and writes use the options
below, which follow RFC 4180.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, url_encode, when
from pyspark.sql.types import StringType, StructField, StructType

from lakecensus.operators.sizes import max_partition_bytes
from lakecensus.sources import files
from lakecensus.sources.csv_splits import read_quoted_records
from lakecensus.sources.workspace import scratch_folder

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Partition names for null and empty values. URL encoding escapes parentheses, so none can collide.
NULL_FOLDER = "(null)"
EMPTY_FOLDER = "(empty)"


def write_csv(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    *,
    single_file: bool = False,
    sort_by: Sequence[str] = (),
    columns: Sequence[str] = ("*",),
) -> None:
    """Overwrite the folder ``path`` with ``columns`` of ``df``, sorting each file by ``sort_by``.

    With ``single_file``, one task sorts and writes all rows, which suits schema-level reports. To
    get a single file for a report that scales with data volume, use ``write_joined_csv``.
    """
    if single_file:
        df = df.repartition(1)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    _writer(df.select(*columns), delimiter).csv(path)


def write_joined_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Overwrite the folder ``path`` with a single CSV file, regardless of row count.

    Headerless part files are written in parallel first. Only then is the folder overwritten and
    the parts concatenated after one header. If the file system supports native concat, the parts
    are staged next to ``path`` and concatenated there. If concat is unsupported or fails, their
    raw bytes are copied through a single stream.
    """
    spark = df.sparkSession
    use_concat = files.can_concat(spark, path)
    if use_concat:
        parent = files.parent_folder(spark, path)
        staging_dir = files.make_unique_folder(spark, parent, "_csv", temporary=True)
    else:
        staging_dir = scratch_folder(spark, "csv")
    try:
        parts_dir = f"{staging_dir}/parts"
        report_path = f"{path}/report.csv"
        _writer(df, delimiter).csv(parts_dir, header=False)
        _writer(df.limit(0), delimiter).csv(path)
        # Hide the header file so an interrupted write cannot be mistaken for a complete report.
        (filename,), header = (
            files.list_names(spark, path),
            f"{parts_dir if use_concat else path}/_header",
        )
        files.move(spark, f"{path}/{filename}", header)
        parts = [
            header,
            *(f"{parts_dir}/{name}" for name in files.list_names(spark, parts_dir)),
        ]
        if not (use_concat and files.concat_files(spark, parts, report_path)):
            files.join_files(spark, parts, report_path)
        files.remove(spark, header)
    finally:
        files.remove(spark, staging_dir)


def write_csv_folders(
    df: DataFrame, path: str, partition_by: str, delimiter: str = ","
) -> None:
    """Overwrite ``path`` with one ``owner=<value>`` partition per value of ``partition_by``.

    Values are URL-encoded in folder names and unchanged in the files. Rows are not shuffled by the
    partition column, so a heavily skewed value is still written by many tasks.
    """
    value = col(partition_by)
    folder = when(value.isNull(), NULL_FOLDER).when(value == "", EMPTY_FOLDER)
    with_owner_df = df.withColumn("owner", folder.otherwise(url_encode(value)))
    _writer(with_owner_df, delimiter).partitionBy("owner").csv(path)


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], delimiter: str = ","
) -> DataFrame:
    """Read a report as string columns. Nulls become empty strings, as CSV cannot distinguish them.

    Spark's CSV reader cannot split multiline files, so it is used only for reports that fit in one
    input split.
    """
    if files.total_bytes(spark, path) > max_partition_bytes(spark):
        values = regexp_extract_all("record", lit('"((?:[^"]++|"")*+)"')).alias(
            "values"
        )
        unescaped = (
            expr(f"""replace(values[{i}], '""', '"')""") for i in range(len(columns))
        )
        return (
            read_quoted_records(spark, path)
            .select(values)
            .select(*unescaped)
            .toDF(*columns)
        )
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.csv(
        path, schema, sep=delimiter, multiLine=True, **_DIALECT
    ).fillna("")


def _writer(df: DataFrame, delimiter: str) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        sep=delimiter, quoteAll=True, partitionOverwriteMode="static", **_DIALECT
    )
