"""Join and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from lakecensus.functions.sql_text import quote
from lakecensus.operators.partitioning import MAX_BROADCAST_ROWS, join_lookup
from lakecensus.operators.sizes import broadcast_threshold_bytes
from lakecensus.sources.workspace import materialize

# Maximum number of 64-bit words in a key filter's bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 1 << 20


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quote(name))


def select_as(df: DataFrame, **sources: str) -> DataFrame:
    """Select and alias only the given columns, so other input columns cannot collide with them."""
    return df.select(*(column(source).alias(name) for name, source in sources.items()))


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions, and add ``extra_columns``."""
    row_struct = struct(*map(column, df.columns)).alias("row")
    return df.select(
        row_struct, *(value.alias(name) for name, value in extra_columns.items())
    )


def unpack_columns(packed: DataFrame, **extra_columns: Column) -> DataFrame:
    """Undo ``pack_columns`` and append ``extra_columns``, replacing any with the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    original_columns = (col("row").getField(name).alias(name) for name in names)
    return packed.select(
        *original_columns, *(value.alias(name) for name, value in extra_columns.items())
    )


def join_narrow(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup of a few fixed-width columns, whose row count bounds its size.

    A lookup with at most ``MAX_BROADCAST_ROWS`` rows is broadcast, unless broadcasts are disabled
    in the session. Otherwise a shuffle join is used, with the hot keys of ``df`` salted.
    """
    lookup = materialize(lookup, "lookup")
    if _can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return join_lookup(df, lookup, keys, how)


def filter_by_keys(df: DataFrame, keys: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop the rows that match a row of ``keys``, which has a few fixed-width columns.

    Intended for wide rows that are expensive to shuffle. A small key set is broadcast directly. For
    a larger one, a broadcast bitmap prefilters the rows and only possible matches are shuffled for
    the exact join.
    """
    keys = materialize(keys, "keys")
    how = "left_semi" if keep else "left_anti"
    if _can_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, how)
    candidates, unmatched = KeyFilter(keys).split(df)
    joined = candidates.join(keys, keys.columns, how)
    return joined if keep else joined.unionByName(unmatched)


class KeyFilter:
    """A bounded-size bitmap filter over ``keys``, with false positives but no false negatives."""

    def __init__(self, keys: DataFrame) -> None:
        hash_sql = f"xxhash64({', '.join(map(quote, keys.columns))})"
        self._word = expr(f"pmod(shiftright({hash_sql}, 6), {_BITMAP_WORDS}) AS word")
        self._bit = f"shiftleft(1L, int({hash_sql} & 63))"
        bitmap = keys.groupBy(self._word).agg(expr(f"bit_or({self._bit}) AS bits"))
        self._words = materialize(bitmap, "bitmap")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        joined = df.select("*", self._word).join(broadcast(self._words), "word", "left")
        may_match = expr(f"(coalesce(bits, 0) & {self._bit}) != 0")
        return joined.filter(may_match).drop("word", "bits"), joined.filter(
            ~may_match
        ).drop("word", "bits")


def _can_broadcast(materialized: DataFrame) -> bool:
    return (
        broadcast_threshold_bytes(materialized.sparkSession) >= 0
        and materialized.count() <= MAX_BROADCAST_ROWS
    )
