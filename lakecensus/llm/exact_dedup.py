"""Exact deduplication in stages: compare by length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from lakecensus.llm.frames import KeyFilter, join_narrow, select_as
from lakecensus.sources.workspace import materialize


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as empty."""
    # Skip single spaces: they are by far the most common run and need no replacement.
    pattern = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
    return regexp_replace(coalesce(text, lit("")), pattern, " ")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = collapse_whitespace,
    prefix_chars: int = 128,
) -> DataFrame:
    """Group documents by normalized text and mark the smallest id in each group as kept.

    Returns one row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``sha256``.
    A document with a unique length, or a unique length and prefix, is ruled out early and has a
    null ``sha256``. Only the remaining candidates are fully hashed. Text is never shuffled.

    Null text is treated as empty. Rows with the same id and text are reported once. Different texts
    with the same id get separate rows, and if one of them is hashed, all are. Non-null ids take
    precedence over null ids. Extra columns are ignored, and empty input gives an empty result.
    """
    texts = select_as(docs, id=id_column, text=text_column)
    normalized_text = normalize(coalesce("text", lit("")))

    fingerprints = texts.select("id", normalized_text.alias("content")).select(
        "id",
        octet_length("content").alias("length"),
        xxhash64(substring("content", 1, prefix_chars)).alias("prefix_hash"),
    )
    fingerprints = materialize(fingerprints, "outlines")
    candidates = _filter_duplicate_candidates(
        _filter_duplicate_candidates(fingerprints, "length"), "length", "prefix_hash"
    )
    # A false positive in the filter only costs an extra hash.
    candidate_filter = KeyFilter(candidates.select("id"))
    (candidate_texts, _), (_, unique_doc_ids) = candidate_filter.split(
        texts
    ), candidate_filter.split(fingerprints.select("id"))

    hashed = candidate_texts.select("id", sha2(normalized_text, 256).alias("sha256"))
    hashed = materialize(hashed.distinct(), "hashes")
    groups = hashed.groupBy("sha256").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    hashed_with_groups = join_narrow(
        hashed, groups.filter("size > 1"), ["sha256"], "left"
    )

    keep_id = coalesce("first", "id")
    return hashed_with_groups.unionByName(
        unique_doc_ids, allowMissingColumns=True
    ).select(
        col("id").alias(id_column),
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        "sha256",
    )


def _filter_duplicate_candidates(fingerprints: DataFrame, *keys: str) -> DataFrame:
    duplicate_keys = (
        fingerprints.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    return join_narrow(fingerprints, duplicate_keys, keys, "left_semi")
