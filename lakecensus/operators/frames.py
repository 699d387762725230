"""Helpers for building and combining DataFrames and converting settings to SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from lakecensus.functions.sql_text import constant_rows_sql

# Maximum rows of a settings table, such as keyword lists, to inline in one pass over the data.
SETTINGS_PER_PASS = 5000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def constant_frame(
    spark: SparkSession, rows: Iterable[Sequence], **types: str
) -> DataFrame:
    """Build a DataFrame from SQL literals, avoiding the Python workers a local list would need."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline({constant_rows_sql(rows, **types)})"
    )


def settings_blocks(settings: DataFrame) -> Iterator[str]:
    """Yield a settings table of any size in one or more batches, each a SQL array literal."""
    rows = settings.toLocalIterator()
    types = dict(settings.dtypes)
    yield constant_rows_sql(islice(rows, SETTINGS_PER_PASS), **types)
    while batch := list(islice(rows, SETTINGS_PER_PASS)):
        yield constant_rows_sql(batch, **types)
