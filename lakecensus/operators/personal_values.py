"""Detect personal data by value, covering cases that field-name rules miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    trim,
)

from lakecensus.functions.contacts import has_email, has_phone
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import quote
from lakecensus.operators.flatten import STRING_TYPES, leaf_values, strings_by_flag
from lakecensus.operators.partitioning import join_lookup
from lakecensus.operators.sizes import shuffle_partitions

# Maximum number of distinct address fingerprints, which bounds the size of their broadcast.
_SHAPE_BUCKETS = 1 << 16
# Paths that share a value are joined in blocks of about this many per side.
_PATHS_PER_BLOCK = 200


def count_contact_patterns(
    records: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count the strings containing email addresses or phone numbers, for each path with a match."""
    return (
        leaf_values(records, types=STRING_TYPES)
        .groupBy("field_path")
        .agg(
            count("*").alias("value_count"),
            count_if(has_email("value_text")).alias("email_values"),
            count_if(has_phone("value_text")).alias("phone_values"),
        )
        .filter("email_values > 0 OR phone_values > 0")
        .withColumn("personal_data", keywords.path_flag())
    )


def find_copied_personal_values(
    source: DataFrame, target: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Find pairs of a personal ``source_path`` and an unflagged ``target_path`` that share values.

    ``overlap_share`` is ``shared_values / target_values``, both counts of distinct values. Each
    side is deduplicated by path and value before the join, so a value counts once however many
    records contain it.
    """

    def distinct_values(values: DataFrame, path_col: str) -> DataFrame:
        return (
            _normalize_values(values)
            .selectExpr(f"field_path AS {path_col}", "value")
            .distinct()
        )

    source_df = distinct_values(
        strings_by_flag(source, keywords, personal=True), "source_path"
    )
    target_df = distinct_values(
        strings_by_flag(target, keywords, personal=False), "target_path"
    )
    shared_counts = (
        join_on_value(source_df, target_df)
        .groupBy("source_path", "target_path")
        .agg(count("*").alias("shared_values"))
    )
    totals = target_df.groupBy("target_path").agg(count("*").alias("target_values"))
    return shared_counts.join(totals, "target_path").selectExpr(
        "source_path",
        "target_path",
        "shared_values",
        "target_values",
        "shared_values / target_values AS overlap_share",
    )


def join_on_value(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Join ``source_path`` rows to ``target_path`` rows on ``value``.

    When maps are keyed by identifiers, one value can appear under many paths on both sides. To
    avoid skew, each side's paths are hashed into blocks, and each block pair gets its own join key.
    """
    sides = {"source": source_df, "target": target_df}
    block_counts = (
        expr(f"ceil(count({side}_path) / {_PATHS_PER_BLOCK}) {side}_blocks")
        for side in sides
    )
    skewed = (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy("value")
        .agg(*block_counts)
    )
    skewed = skewed.filter("source_blocks * target_blocks > 1")
    keys = ["value", "source_block", "target_block"]

    def assign_blocks(side: str, other_side: str) -> DataFrame:
        salted = join_lookup(sides[side], skewed, ["value"], "left").selectExpr(
            "value",
            f"{side}_path",
            f"pmod(xxhash64({side}_path), coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}_block",
        )
        # Set the partition count explicitly, or Spark would coalesce these small partitions.
        return salted.repartition(shuffle_partitions(salted), *keys)

    return (
        assign_blocks("source", "target")
        .join(assign_blocks("target", "source"), keys)
        .drop(*keys[1:])
    )


def locate_subjects(
    subjects: DataFrame,
    subject_id: str,
    address: str,
    records: DataFrame,
    record_id: str,
    received_at: str,
) -> DataFrame:
    """Count the ``records`` whose entire value matches a subject's address, per subject and path.

    Also returns their ``first_id`` and ``last_received``. Addresses shared by several subjects
    are ambiguous and are excluded.
    """
    addresses = (
        subjects.groupBy(_normalize_text(quote(address)).alias("value"))
        .agg(F.min(quote(subject_id)).alias("_subject"), count("*").alias("_holders"))
        .filter("_holders = 1 AND value != ''")
    )
    # Few values match an address in both length and @ position. Filtering out the rest map-side
    # keeps nearly the whole table out of the shuffle.
    fingerprint = expr(
        f"hash(length(value), instr(value, '@')) & {_SHAPE_BUCKETS - 1} AS _shape"
    )
    address_fingerprints = broadcast(addresses.select(fingerprint).distinct())
    candidates = (
        _normalize_values(
            leaf_values(records, [record_id, received_at], types=STRING_TYPES)
        )
        .select("*", fingerprint)
        .join(address_fingerprints, "_shape", "left_semi")
        .groupBy("value", "field_path")
        .agg(
            count_distinct(quote(record_id)).alias("records"),
            F.min(quote(record_id)).alias("first_id"),
            F.max(quote(received_at)).alias("last_received"),
        )
    )
    return candidates.join(addresses, "value").select(
        col("_subject").alias(subject_id),
        "field_path",
        "records",
        "first_id",
        "last_received",
    )


def _normalize_text(column: str) -> Column:
    # Keep the result non-nullable, or a join would add a null filter that prevents exchange reuse.
    return lower(trim(coalesce(column, lit(""))))


def _normalize_values(values: DataFrame) -> DataFrame:
    return values.filter("trim(value_text) != ''").withColumn(
        "value", _normalize_text("value_text")
    )
