"""Build a data dictionary of the lake's attributes across datasets and naming conventions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, max_by

from lakecensus.functions import paths
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.types import is_assessed, is_container
from lakecensus.operators.catalog import FIELD_KEY, current_fields
from lakecensus.operators.partitioning import join_lookup


def named_leaves(fields: DataFrame) -> DataFrame:
    """Return leaf fields with an added ``term`` column, dropping those whose term is empty."""
    leaves = fields.filter(~is_container())
    return leaves.withColumn("term", paths.term("field_path")).filter("term != ''")


def describe_terms(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return one row per term with its usage counts and most frequent spelling and data type."""
    dimensions = ["spelling", "data_type", "dataset_id"]
    # Count each term's fields by three dimensions in one pass. Only one is non-null in each row.
    counts = (
        named_leaves(current_fields(catalog))
        .withColumn("spelling", paths.attribute("field_path"))
        .withColumn("personal", keywords.is_personal())
        .groupingSets([["term", dim] for dim in dimensions], "term", *dimensions)
        .agg(count("*").alias("uses"), count_if("personal").alias("personal_uses"))
    )

    def most_frequent(dim: str) -> Column:
        return expr(f"min_by({dim}, if({dim} IS NULL, NULL, struct(-uses, {dim})))")

    return counts.groupBy("term").agg(
        expr("sum(uses) FILTER (WHERE data_type IS NOT NULL) AS fields"),
        count("dataset_id").alias("datasets"),
        count("spelling").alias("spellings"),
        most_frequent("spelling").alias("top_spelling"),
        most_frequent("data_type").alias("top_type"),
        expr(
            "sum(personal_uses) FILTER (WHERE data_type IS NOT NULL) AS personal_fields"
        ),
    )


def find_type_outliers(catalog: DataFrame) -> DataFrame:
    """Return current fields whose type differs from the strict majority type for their term."""
    leaves = named_leaves(current_fields(catalog))
    majority_types = (
        leaves.groupBy("term", "data_type")
        .agg(count("*").alias("uses"))
        .groupBy("term")
        .agg(
            max_by("data_type", "uses").alias("usual_type"),
            F.max("uses").alias("usual_uses"),
            F.sum("uses").alias("all_uses"),
        )
        .filter("2 * usual_uses > all_uses AND usual_uses < all_uses")
    )
    return (
        join_lookup(leaves, majority_types, ["term"])
        .filter("data_type != usual_type")
        .select(
            *FIELD_KEY,
            "term",
            "usual_type",
            expr("usual_uses / all_uses AS usual_share"),
            (is_assessed("usual_type") & ~is_assessed()).alias("escapes_check"),
        )
    )
