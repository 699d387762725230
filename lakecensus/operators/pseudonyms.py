"""Pseudonymization of values flagged as personal data in nested datasets."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, when
from pyspark.sql.types import ArrayType, StringType, StructType

from lakecensus.functions.cells import SlotExpression
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.slots import column_slots
from lakecensus.functions.sql_text import literal, quote, struct_sql
from lakecensus.functions.types import text_sql
from lakecensus.operators.flatten import SCALAR_TYPES, explode_cells, leaf_values


def pseudonymize(
    df: DataFrame, secret: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Tokenize personal strings and null out other personal values, preserving rows and schema.

    A token is the string's HMAC-SHA-256 keyed with ``secret``, so equal strings still join across
    fields, tables and runs. Nulls, map keys, array lengths and element order are preserved. No
    shuffle is needed. The key appears in the query plan, so protect Spark's event log as you
    would the secret.
    """
    if not secret:
        raise ValueError("a secret is required, or anyone could recompute the tokens")

    def mask_sql(expr: SlotExpression) -> str:
        slot, value = expr.slot, expr.value
        if not any(node.in_map or keywords.matches(node.path) for node in slot.walk()):
            return value
        if slot.is_scalar:
            masked = (
                _hmac_sql(value, secret)
                if isinstance(slot.dtype, StringType)
                else "NULL"
            )
            is_personal = keywords.personal_sql(expr.path) if slot.in_map else "true"
            return f"if({is_personal}, {masked}, {value})"
        if isinstance(slot.dtype, StructType):
            fields = (
                SlotExpression(c, f"{value}.{quote(c.step)}", expr.map_keys)
                for c in slot.children
            )
            struct_args = ", ".join(
                f"{literal(f.slot.step)}, {mask_sql(f)}" for f in fields
            )
            return f"if({value} IS NULL, NULL, named_struct({struct_args}))"
        (child,), item, key = (
            slot.children,
            f"_item{len(slot.route)}",
            f"_key{len(slot.route)}",
        )
        if isinstance(slot.dtype, ArrayType):
            return f"transform({value}, {item} -> {mask_sql(SlotExpression(child, item, expr.map_keys))})"
        entry = SlotExpression(
            child, item, (*expr.map_keys, text_sql(key, slot.dtype.keyType))
        )
        return f"transform_values({value}, ({key}, {item}) -> {mask_sql(entry)})"

    columns = (
        SlotExpression(slot, quote(slot.step)) for slot in column_slots(df.schema)
    )
    return df.selectExpr(
        *(f"{mask_sql(column)} AS {column.value}" for column in columns)
    )


def audit_copy(
    original: DataFrame, pseudonymized: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Report the ``treatment`` and pseudonymized value stats per populated path in ``original``."""

    def build_cell_sql(expr: SlotExpression) -> str | None:
        if not expr.slot.is_scalar:
            return None
        return struct_sql(
            field_path=f"if({expr.value} IS NULL, NULL, {expr.path})",
            is_string=str(isinstance(expr.slot.dtype, StringType)),
        )

    treatment = when(~keywords.is_personal(), "kept").when(
        bool_or("is_string"), "token"
    )
    treatments = (
        explode_cells(original, build_cell_sql, "field_path STRING, is_string BOOLEAN")
        .filter("field_path IS NOT NULL")
        .groupBy("field_path")
        .agg(treatment.otherwise("nulled").alias("treatment"))
    )
    value_stats = (
        leaf_values(pseudonymized, types=SCALAR_TYPES)
        .groupBy("field_path", "value_text")
        .count()
        .groupBy("field_path")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("distinct_values"),
            F.min("value_text").alias("least_value"),
        )
    )
    return treatments.join(value_stats, "field_path", "left").fillna(0)


def _hmac_sql(value_sql: str, secret: str) -> str:
    """Build an HMAC-SHA-256 expression from Spark's built-in ``sha2``, following RFC 2104."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha2(X'{outer_key}' || unhex(sha2(X'{inner_key}' || binary({value_sql}), 256)), 256)"
