"""List the fields of a schema and measure their completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType, StructType

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.slots import Slot, all_slots
from lakecensus.functions.sql_text import (
    any_of_sql,
    array_sql,
    constant_rows_sql,
    quote,
)
from lakecensus.operators.field_records import unsupported_slots
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.sampling import sample_slots


def declared_fields(df: DataFrame) -> DataFrame:
    """List columns and struct fields depth-first with their parent and type, reading no rows."""
    fields = (slot for slot in all_slots(df.schema) if slot.is_field)
    return constant_frame(
        df.sparkSession,
        (
            (field_no, f.path, f.parent_path, f.label)
            for field_no, f in enumerate(fields, start=1)
        ),
        field_no="int",
        field_path="string",
        parent_path="string",
        data_type="string",
    )


def leaf_summary(
    df: DataFrame, order_by: str | None = None, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return the type, populated row count, first value and flag of each scalar outside maps.

    For a directory of files with different schemas, this shows the coverage of each field.
    """
    leaves = [
        slot for slot in all_slots(df.schema) if slot.is_scalar and not slot.in_map
    ]
    return (
        sample_slots(df, leaves, order_by)
        .select("field_path", "data_type", "filled_rows", "sample_data")
        .withColumn("personal_data", keywords.path_flag())
    )


def left_out_fields(df: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS) -> DataFrame:
    """Count populated rows for fields that a first-value inventory omits as unsupported types."""
    slots = unsupported_slots(df.schema)
    metadata_sql = constant_rows_sql(
        (
            (slot.path, "field" if slot.is_field else "element", slot.label)
            for slot in slots
        ),
        field_path="string",
        place="string",
        data_type="string",
    )
    counts = _count_filled(df, [[slot] for slot in slots], metadata_sql)
    return counts.drop("group_rows").withColumn("personal_data", keywords.path_flag())


def never_filled_fields(
    df: DataFrame, group_by: Sequence[str] = (), keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return each group's fields that have no non-null scalar, with its row count ``group_rows``.

    Structs and arrays of structs are checked field by field. Other arrays and maps are checked by
    their elements and values, so a map with keys but only null values counts as unpopulated.
    """
    fields = [
        slot
        for slot in all_slots(df.schema)
        if slot.is_field and not _is_struct_slot(slot)
    ]
    scalars = [[slot for slot in field.walk() if slot.is_scalar] for field in fields]
    metadata_sql = constant_rows_sql(
        ([field.path] for field in fields), field_path="string"
    )
    return (
        _count_filled(df, scalars, metadata_sql, group_by)
        .filter("filled_rows = 0")
        .drop("filled_rows")
        .withColumn("personal_data", keywords.path_flag())
    )


def _is_struct_slot(slot: Slot) -> bool:
    if isinstance(slot.dtype, ArrayType):
        return _is_struct_slot(slot.children[0])
    return isinstance(slot.dtype, StructType)


def _count_filled(
    df: DataFrame,
    items: Sequence[Sequence[Slot]],
    metadata_sql: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count rows with a value in any of an item's slots, per group, and attach the item's metadata.

    All items are counted in a single hash aggregate, so the input rows are never exploded.
    """
    predicates = (any_of_sql(slot.has_value_sql() for slot in item) for item in items)
    counts = array_sql(f"count_if({predicate})" for predicate in predicates)
    counts = expr(f"CAST({counts} AS ARRAY<BIGINT>) AS _counts")
    group_cols = [quote(name) for name in group_by]
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("group_rows"), counts)
        .selectExpr("*", f"posexplode({metadata_sql}) AS (_item_no, _item)")
        .selectExpr(
            *group_cols, "_item.*", "_counts[_item_no] AS filled_rows", "group_rows"
        )
    )
