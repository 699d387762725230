"""Statistics per field path, over all values at any depth."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    grouping,
    length,
    lit,
    pmod,
    xxhash64,
)

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import quote
from lakecensus.operators.flatten import (
    STRING_TYPES,
    filled_paths,
    leaf_values,
    strings_by_flag,
)
from lakecensus.operators.partitioning import deduplicate_by_key

# The frequent-items sketch's error is bounded by this factor * value count / tracked items.
_SKETCH_ERROR_FACTOR = 3.5
_HASH_RANGE = 1 << 32


def profile_fields(
    records: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute exact completeness and cardinality per path, counting each row as one record."""
    value_stats = (
        leaf_values(records)
        .groupBy("field_path", "value_text")
        .agg(count("*").alias("occurrences"))
        .groupBy("field_path")
        .agg(
            expr("sum(occurrences) AS value_count"),
            expr("count(*) AS distinct_values"),
            expr("sum(if(trim(value_text) = '', occurrences, 0)) AS blank_values"),
            expr("max(length(value_text)) AS max_length"),
        )
    )
    return value_stats.join(fill_rates(records), "field_path").select(
        "field_path",
        "value_count",
        "records",
        "fill_rate",
        "distinct_values",
        "blank_values",
        "max_length",
        keywords.path_flag().alias("personal_data"),
    )


def fill_rates(records: DataFrame) -> DataFrame:
    """Compute each path's fill rate: ``records`` with a value divided by ``all_records``."""
    return (
        filled_paths(records)
        .groupBy("field_path")
        .agg(count("*").alias("records"))
        .withColumn("all_records", records.agg(count("*")).scalar())
        .withColumn("fill_rate", expr("records / all_records"))
    )


def sample_records(
    df: DataFrame, id_column: str, probability: float, seed: int = 0
) -> DataFrame:
    """Randomly sample the distinct ids and return one row per sampled id.

    Sampling uses a hash of the id, so it does not depend on the file layout or on task retries.
    """
    id_hash = pmod(xxhash64(lit(seed), quote(id_column)), lit(_HASH_RANGE))
    return deduplicate_by_key(
        df.filter(id_hash < round(probability * _HASH_RANGE)), [id_column]
    )


def count_values(
    records: DataFrame,
    id_column: str,
    partition_by: Sequence[str] = (),
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Count values per partition and path, with their lowest record id and the personal data flag.

    Partition columns are not treated as record fields.
    """
    return (
        leaf_values(records, [*partition_by, id_column], skip=partition_by)
        .groupBy(*map(quote, partition_by), "field_path")
        .agg(
            count("*").alias("value_count"),
            F.min(quote(id_column)).alias(f"first_{id_column}"),
        )
        .withColumn("personal_data", keywords.path_flag())
    )


def estimate_cardinality(
    df: DataFrame, group: str, relative_error: float = 0.02
) -> DataFrame:
    """Count values and estimate cardinality per path, by ``group`` and overall (``is_total``).

    Only fixed-size HyperLogLog++ sketches are shuffled, never the values. The sketches are not
    affected by row order or duplicates. ``relative_error`` is their relative standard deviation.
    """
    return (
        leaf_values(df, [group])
        .select(quote(group), "field_path", xxhash64("value_text").alias("value_hash"))
        .groupingSets(
            [[quote(group), "field_path"], ["field_path"]], quote(group), "field_path"
        )
        .agg(
            (grouping(quote(group)) == 1).alias("is_total"),
            count("*").alias("value_count"),
            approx_count_distinct("value_hash", relative_error).alias(
                "distinct_estimate"
            ),
        )
    )


def length_quantiles(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute the string count, the named length quantiles and the maximum length per path.

    There are few distinct lengths, so an exact histogram is as small as a sketch.
    """
    path_window = Window.partitionBy("field_path")
    histogram = (
        leaf_values(df, types=STRING_TYPES)
        .groupBy("field_path", length("value_text").alias("length"))
        .count()
        .select(
            "field_path",
            "length",
            F.sum("count").over(path_window.orderBy("length")).alias("up_to_length"),
            F.sum("count").over(path_window).alias("value_count"),
        )
    )
    quantile_exprs = (
        expr(f"min(if(up_to_length >= {quantile} * value_count, length, NULL))").alias(
            name
        )
        for name, quantile in quantiles.items()
    )
    max_length = F.max("length").alias("max_length")
    return histogram.groupBy("field_path", "value_count").agg(
        *quantile_exprs, max_length
    )


def frequent_values(
    df: DataFrame,
    min_support: float,
    tolerance: float,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Find the strings that make up at least ``min_support`` of a non-personal path's values.

    Values below ``min_support - tolerance`` are never returned. Each task emits one bounded
    frequent-items sketch per path, whereas exact counts would shuffle every distinct value.
    """
    error_margin = tolerance / 2
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error_margin)
    top_k = math.ceil(1 / (min_support - tolerance))
    return (
        strings_by_flag(df, keywords, personal=False)
        .groupBy("field_path")
        .agg(
            count("*").alias("value_count"),
            expr(
                f"approx_top_k(value_text, {top_k}, {max(max_tracked, top_k)}) AS top"
            ),
        )
        .selectExpr(
            "field_path", "value_count", "inline(top) AS (value_text, count_estimate)"
        )
        .filter(
            col("count_estimate") >= (min_support - error_margin) * col("value_count")
        )
        .drop("value_count")
    )
