"""Discover and rank map keys, which appear in the data but not in the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_distinct, desc, expr

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.operators.flatten import map_entries
from lakecensus.operators.partitioning import top_n_per_group
from lakecensus.operators.sampling import ROW_KEY, with_row_key


def discover_map_keys(
    df: DataFrame, id_col: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """List every map key with its record count, first non-null value and personal-data flag.

    Records are counted by distinct ``id_col``, which also sets the sampling order. In an array of
    maps only the last entry for each key can be sampled.
    """
    entries = map_entries(with_row_key(df, id_col), [ROW_KEY], merge_maps=True)
    first_sql = f"min(struct({ROW_KEY}, cell_no, value_text)) FILTER (WHERE value_text IS NOT NULL)"
    return (
        entries.groupBy("map_key", "map_path")
        .agg(
            count_distinct(ROW_KEY).alias("records"),
            expr(f"coalesce(({first_sql}).value_text, '') AS sample_data"),
        )
        .withColumn("field_path", concat_ws(".", "map_path", "map_key"))
        .withColumn("personal_data", keywords.path_flag())
        .select("map_path", "map_key", "records", "sample_data", "personal_data")
    )


def top_map_keys(df: DataFrame, id_col: str, limit: int) -> DataFrame:
    """Return each map's top ``limit`` keys by record count, with its total number of keys."""
    counts = (
        map_entries(with_row_key(df, id_col), [ROW_KEY])
        .filter("map_path IS NOT NULL")
        .groupBy("map_path", "map_key")
        .agg(count_distinct(ROW_KEY).alias("records"))
    )
    # Both branches below reuse one shuffle exchange, so the table is scanned once. Reuse requires
    # that both read ``records``, and the filter above, which the join would add to only one branch.
    totals = counts.groupBy("map_path").agg(
        expr("count_if(records >= 0) AS total_keys")
    )
    frequency_order = [desc("records"), "map_key"]
    ranked = top_n_per_group(counts, ["map_path"], frequency_order, limit, "key_rank")
    return ranked.join(totals, "map_path").select(
        "map_path",
        "key_rank",
        "map_key",
        "records",
        "total_keys",
        (col("total_keys") > limit).alias("is_truncated"),
    )
