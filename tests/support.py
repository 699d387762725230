"""Helpers for building sessions, reading tables and comparing rows."""

import csv
import os
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def local_session() -> SparkSession:
    spark = (
        SparkSession.builder.master(os.environ.get("TEST_SPARK_MASTER", "local[*]"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def without_broadcasts(spark):
    """Temporarily disable automatic broadcast joins, as if both sides were large."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def row_counts(rows) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or row lists match, ignoring order but counting duplicates."""
    actual = row_counts(actual)
    expected = row_counts(expected)
    missing = list(expected - actual)
    surplus = list(actual - expected)
    assert (
        not missing and not surplus
    ), f"missing: {missing[:5]}\nsurplus: {surplus[:5]}"


def run_sql(lake: str, sql: str):
    """Run ``sql`` against the lake's tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(lake).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, lake: str, sql: str):
    columns, rows = run_sql(lake, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


@cache
def load_table(lake: str, name: str):
    """Return a table's Spark schema and its rows as dictionaries, sorted by the first column."""
    table = pq.read_table(f"{lake}/{name}.parquet")
    rows = table.sort_by(table.column_names[0]).to_pylist(maps_as_pydicts="strict")
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True), rows


def csv_rows(directory, delimiter=","):
    """Read all CSV files under a directory without Spark and return the header and rows."""
    header, rows = None, []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file, delimiter=delimiter)
            rows += map(tuple, data_rows)
    return header, rows


def file_mtimes(directory) -> dict:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
