"""Field extraction and schema evolution for registered Avro schemas, before any data is ingested.

A *versions* DataFrame has ``schema_id``, ``topic_name``, ``version_no`` and ``schema_json``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from lakecensus.functions.json_text import avro_fields, rejection_reason
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.operators.history import change_kind
from lakecensus.operators.partitioning import add_row_numbers, repartition_small_input
from lakecensus.sources.workspace import materialize

_VERSION_COLUMNS = ("schema_id", "topic_name", "version_no")


class ParsedSchemas(NamedTuple):
    """The ``usable`` versions with their ``fields``, and ``rejected`` ones with JSON and reason."""

    usable: DataFrame
    rejected: DataFrame


def parse_schemas(versions: DataFrame) -> ParsedSchemas:
    """Parse each schema once. Only a JSON record schema with a list of fields is usable."""
    parsed = materialize(
        repartition_small_input(versions)
        .withColumn("fields", avro_fields("schema_json"))
        .selectExpr(
            *_VERSION_COLUMNS,
            "fields",
            "fields IS NOT NULL AS usable",
            "if(fields IS NULL, schema_json, NULL) AS schema_json",
        ),
        "avro-fields",
    )
    rejected = parsed.filter("NOT usable").select(*_VERSION_COLUMNS, "schema_json")
    return ParsedSchemas(
        usable=parsed.filter("usable").select(*_VERSION_COLUMNS, "fields"),
        rejected=rejected.withColumn("reason", rejection_reason("schema_json")),
    )


def schema_fields(
    schemas: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return one row per usable schema and field at any depth, flagged by its path."""
    fields = schemas.selectExpr("schema_id", "inline(fields)")
    return fields.withColumn("personal_data", keywords.path_flag())


def version_changes(
    schemas: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Find fields added, removed or retyped between consecutive usable schemas of each topic."""
    versions = schemas.select(*_VERSION_COLUMNS)
    numbered = add_row_numbers(
        versions, ["topic_name"], ["version_no", "schema_id"], "place"
    )
    previous = numbered.selectExpr(
        "topic_name", "place + 1 AS place", "schema_id AS previous_id"
    )
    type_map = "map_from_arrays(fields.field_path, fields.avro_type)"
    type_pairs = "map_zip_with(old, new, (path, old_type, new_type) -> array(old_type, new_type))"
    return (
        numbered.join(previous, ["topic_name", "place"])
        .join(
            schemas.selectExpr("schema_id AS previous_id", f"{type_map} AS old"),
            "previous_id",
        )
        .join(schemas.selectExpr("schema_id", f"{type_map} AS new"), "schema_id")
        .selectExpr("*", f"explode({type_pairs}) AS (field_path, types)")
        .selectExpr("*", "types[0] AS old_type", "types[1] AS new_type")
        .filter("old_type IS DISTINCT FROM new_type")
        .select(
            "schema_id",
            "field_path",
            "topic_name",
            "previous_id",
            change_kind("old_type", "new_type"),
            "old_type",
            "new_type",
            keywords.path_flag().alias("personal_data"),
        )
    )
