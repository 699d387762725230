"""Discover the fields inside a JSON column that the schema declares as a plain string."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakecensus.functions.json_text import json_scalars, rejection_reason
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import literal, quote
from lakecensus.operators.partitioning import repartition_small_input
from lakecensus.sources.workspace import materialize


class JsonInventory(NamedTuple):
    """The discovered ``fields`` and the rows ``rejected`` by the parser, each with a ``reason``."""

    fields: DataFrame
    rejected: DataFrame


def inventory_json(
    df: DataFrame, id_col: str, json_col: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> JsonInventory:
    """Count the scalars in ``json_col`` per path and JSON type, parsing each document once."""
    json_df = df.selectExpr(f"{quote(id_col)} AS id", f"{quote(json_col)} AS text")
    parsed = materialize(
        repartition_small_input(json_df.filter("text IS NOT NULL"))
        .withColumn("found", json_scalars("text"))
        .selectExpr("id", "found", "if(found IS NULL, text, NULL) AS rejected"),
        "json-scalars",
    )
    fields = (
        parsed.selectExpr("id", "inline(found)")
        .groupBy(expr(f"{literal('.' + json_col)} || path AS field_path"), "json_type")
        .agg(
            F.sum("scalars").alias("value_count"),
            count("*").alias("records"),
            F.min("id").alias("first_id"),
        )
        .withColumn("personal_data", keywords.path_flag())
    )
    reason = rejection_reason("rejected")
    rejected = parsed.filter("rejected IS NOT NULL").select("id", "rejected", reason)
    return JsonInventory(fields, rejected.toDF(id_col, json_col, "reason"))
