"""Flatten nested records into one row per value, populated path or map entry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, size
from pyspark.sql.types import AtomicType, StringType, StructType

from lakecensus.functions.cells import (
    CellBuilder,
    SlotExpression,
    cells_sql,
    merged_map_sql,
)
from lakecensus.functions.keywords import Keywords
from lakecensus.functions.slots import CollectionStep
from lakecensus.functions.sql_text import literal, quote, struct_sql
from lakecensus.functions.types import ASSESSED_TYPES

STRING_TYPES = (StringType,)
SCALAR_TYPES = (AtomicType,)
_VALUE_TYPE = "field_path STRING, value_text STRING"


def explode_cells(
    df: DataFrame,
    build_cell: CellBuilder,
    cell_schema: str,
    *,
    keep: Sequence[str] = (),
    skip: Sequence[str] = (),
    merge_maps: bool = False,
) -> DataFrame:
    """Return one row per cell, with the ``keep`` columns, ``cell_no`` and the cell's fields.

    ``cell_no`` orders the cells of one path within a record. Columns in ``skip`` are not
    traversed. ``cell_schema`` defines the cell's fields when the input schema yields no cells.
    """
    schema = StructType([field for field in df.schema.fields if field.name not in skip])
    cells = cells_sql(schema, build_cell, merge_maps=merge_maps)
    cells = cells or f"CAST(array() AS ARRAY<STRUCT<{cell_schema}>>)"
    keep_cols = [quote(name) for name in keep]
    # Project the array separately so that the explode shares a codegen stage with downstream
    # operators. An inner explode would make Catalyst build the array twice, once to check its size.
    return (
        df.selectExpr(*keep_cols, f"{cells} AS _cells")
        .selectExpr(*keep_cols, "posexplode_outer(_cells) AS (cell_no, _cell)")
        .filter("cell_no IS NOT NULL")
        .selectExpr(*keep_cols, "cell_no", "_cell.*")
    )


def leaf_values(
    df: DataFrame,
    keep: Sequence[str] = (),
    *,
    types: tuple[type, ...] = ASSESSED_TYPES,
    skip: Sequence[str] = (),
    merge_maps: bool = False,
) -> DataFrame:
    """Return one row per non-null value of ``types``, with ``field_path`` and ``value_text``."""

    def build_cell(expr: SlotExpression) -> str | None:
        if not isinstance(expr.slot.dtype, types):
            return None
        return struct_sql(field_path=expr.path, value_text=expr.text)

    cells = explode_cells(
        df, build_cell, _VALUE_TYPE, keep=keep, skip=skip, merge_maps=merge_maps
    )
    return cells.filter("value_text IS NOT NULL")


def strings_by_flag(df: DataFrame, keywords: Keywords, *, personal: bool) -> DataFrame:
    """Return the strings at paths whose flag matches ``personal``. Other fields are not read."""

    def build_cell(expr: SlotExpression) -> str | None:
        value = _value_if_flagged(expr, keywords, personal)
        if value is None or not isinstance(expr.slot.dtype, STRING_TYPES):
            return None
        return struct_sql(field_path=expr.path, value_text=value)

    return explode_cells(df, build_cell, _VALUE_TYPE).filter("value_text IS NOT NULL")


def personal_value_count(
    schema: StructType, keywords: Keywords, types: tuple[type, ...] = ASSESSED_TYPES
) -> Column:
    """Count each record's values of ``types`` at personal-data paths, without exploding it."""

    def build_cell(expr: SlotExpression) -> str | None:
        value = _value_if_flagged(expr, keywords, personal=True)
        if value is None or not isinstance(expr.slot.dtype, types):
            return None
        return f"{value} IS NOT NULL"

    return size(
        array_remove(F.expr(cells_sql(schema, build_cell) or "array(false)"), False)
    )


def _value_if_flagged(
    expr: SlotExpression, keywords: Keywords, personal: bool
) -> str | None:
    """Build SQL for the value when its path's flag equals ``personal``; ``None`` if it cannot."""
    if expr.slot.in_map:
        return (
            f"if({keywords.personal_sql(expr.path)} = {personal}, {expr.value}, NULL)"
        )
    return expr.value if keywords.matches(expr.slot.path) == personal else None


def leaf_values_with_positions(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``leaf_values`` with their ``data_type`` and array ``positions``, e.g. "0,2"."""

    def build_cell(expr: SlotExpression) -> str | None:
        if not isinstance(expr.slot.dtype, ASSESSED_TYPES):
            return None
        indexes = (f"CAST({index} AS STRING)" for index in expr.positions)
        return struct_sql(
            field_path=expr.path,
            positions=" || ',' || ".join(indexes) or "''",
            value_text=expr.text,
            data_type=literal(expr.slot.label),
        )

    schema = "field_path STRING, positions STRING, value_text STRING, data_type STRING"
    return (
        explode_cells(df, build_cell, schema, keep=keep)
        .filter("value_text IS NOT NULL")
        .drop("cell_no")
    )


def filled_paths(
    df: DataFrame, keep: Sequence[str] = (), *, empty_fills: bool = True
) -> DataFrame:
    """Return one row per record and ``field_path`` with a non-null string, int or bigint.

    If ``empty_fills`` is false, empty strings are treated as missing.
    """

    def build_cell(expr: SlotExpression) -> str | None:
        if not isinstance(expr.slot.dtype, ASSESSED_TYPES):
            return None
        require_non_empty = not empty_fills and isinstance(expr.slot.dtype, StringType)
        predicate = "!= ''" if require_non_empty else "IS NOT NULL"
        return f"if({expr.value} {predicate}, {expr.path}, NULL)"

    paths = cells_sql(df.schema, build_cell) or "CAST(array() AS ARRAY<STRING>)"
    keep_cols = [quote(name) for name in keep]
    return (
        df.selectExpr(*keep_cols, f"array_distinct({paths}) AS _paths")
        .selectExpr(*keep_cols, "explode_outer(_paths) AS field_path")
        .filter("field_path IS NOT NULL")
    )


def map_entries(
    df: DataFrame, keep: Sequence[str] = (), *, merge_maps: bool = False
) -> DataFrame:
    """Return one row per map entry: ``map_path``, ``map_key`` and, for scalars, ``value_text``."""

    def build_cell(expr: SlotExpression) -> str | None:
        if expr.slot.step is not CollectionStep.MAP_VALUE:
            return None
        return struct_sql(
            map_path=expr.holder_path,
            map_key=expr.map_keys[-1],
            value_text=expr.text if expr.slot.is_scalar else literal(None),
        )

    schema = "map_path STRING, map_key STRING, value_text STRING"
    return explode_cells(df, build_cell, schema, keep=keep, merge_maps=merge_maps)


def merge_map_array(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Merge the array of maps in ``column`` into one row per record and key, with the last value.

    ``entries`` counts the elements that contain the key. Maps are merged within each record, so
    no shuffle is needed.
    """
    array_col = quote(column)
    cell = struct_sql(
        field_path=f"concat({literal(f'.{column}.')}, CAST(_entry.key AS STRING))",
        last_value_text="CAST(_entry.value AS STRING)",
        entries=f"size(filter({array_col}, _map -> map_contains_key(_map, _entry.key)))",
    )
    cells = f"transform(map_entries({merged_map_sql(array_col)}), _entry -> {cell})"
    return df.select(*map(quote, keep), F.expr(f"inline({cells})"))
