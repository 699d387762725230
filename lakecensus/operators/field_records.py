"""Field records: one row per field with its path, parent, sample and type label.

There are two modes. ``first_value_records`` describes each column by its first non-null value
and matches the layout of existing reports. ``full_records`` describes every field found in any
row. Both return ``field_no`` (the position in the schema, for sorting), ``name``, ``parent``,
``sample_data`` and ``data_type``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from lakecensus.functions.cells import SlotExpression, merged_map_sql
from lakecensus.functions.slots import (
    Slot,
    CollectionStep,
    all_slots,
    column_slots,
    slot_numbers,
)
from lakecensus.functions.sql_text import literal, quote, struct_sql
from lakecensus.functions.types import ASSESSED_TYPES, CONTAINER_TYPES, text_sql
from lakecensus.operators.flatten import explode_cells
from lakecensus.operators.sampling import (
    ROW_KEY,
    select_first_non_null_rows,
    first_value_candidates,
    first_value_sql,
    sample_slots,
    with_row_key,
)

_RECORD_TYPE = (
    "field_no INT, name STRING, parent STRING, sample_data STRING, data_type STRING"
)
# Types that a first-value inventory supports, as fields and as array elements.
_SUPPORTED_FIELD_TYPES = (*ASSESSED_TYPES, *CONTAINER_TYPES)
_SUPPORTED_ELEMENT_TYPES = (StringType, StructType, MapType)


def first_value_records(
    df: DataFrame, order_by: str | None = None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Build field records from each column's first non-null value, per ``group_by`` group.

    Empty strings, arrays and maps count as non-null. An all-null column is listed from the schema,
    with empty samples. Within the sampled value:

    * strings, ints and bigints are sampled as text, structs, arrays and maps produce a row with no
      sample, and other types are skipped (see ``unsupported_slots``);
    * an array is represented by its first element, except that an array of maps is merged across
      all its elements, keeping the last entry for each key;
    * each map key produces a row with its value's type. Scalars are sampled as text, which may be
      null, and nested values are traversed so that their fields are flagged under their own paths;
    * the string fields of a null struct are listed without that struct's path segment.
    """
    aliases = {
        field.name: f"_anchor{index}" for index, field in enumerate(df.schema.fields)
    }
    first_value_exprs = [
        F.expr(
            f"({first_value_sql(quote(f.name), f.dataType)}).value AS {aliases[f.name]}"
        )
        for f in df.schema.fields
    ]
    arrays = [f"CAST(array() AS ARRAY<STRUCT<{_RECORD_TYPE}>>)"]
    for field_no, slot in enumerate(all_slots(df.schema)):
        if _is_reachable(slot) and _is_supported(slot):
            arrays += _slot_records(slot, field_no, aliases[slot.route[0]])
    group_cols = [quote(name) for name in group_by]
    if group_cols:
        candidates = select_first_non_null_rows(df, group_by, order_by)
    else:
        candidates = first_value_candidates(df, _anchored_columns(df.schema), order_by)
    first_values = (
        with_row_key(candidates, order_by).groupBy(*group_cols).agg(*first_value_exprs)
    )
    return first_values.selectExpr(*group_cols, f"inline(concat({', '.join(arrays)}))")


def unsupported_slots(schema: StructType) -> list[Slot]:
    """Return the fields and array elements whose types ``first_value_records`` skips."""
    return [
        slot
        for slot in all_slots(schema)
        if _is_reachable(slot) and not _is_supported(slot)
    ]


def _anchored_columns(schema: StructType) -> list[Slot]:
    return [column for column in column_slots(schema) if _is_supported(column)]


def _is_supported(slot: Slot) -> bool:
    return isinstance(
        slot.dtype,
        _SUPPORTED_FIELD_TYPES if slot.is_field else _SUPPORTED_ELEMENT_TYPES,
    )


def _is_reachable(slot: Slot) -> bool:
    if slot.holder is None:
        return True
    return not slot.in_map and _is_supported(slot.holder) and _is_reachable(slot.holder)


def _anchor_value_sql(slot: Slot, root_col: str) -> str:
    """Build SQL that reads the slot from ``root_col``, taking the first element of each array."""
    if slot.holder is None:
        return root_col
    parent_sql = _anchor_value_sql(slot.holder, root_col)
    return (
        f"{parent_sql}.{quote(slot.step)}" if slot.is_field else f"get({parent_sql}, 0)"
    )


def _slot_records(slot: Slot, field_no: int, root_col: str) -> Iterator[str]:
    """Yield SQL arrays with the slot's own record and, for a map, the records of its keys."""

    def record_sql(name: str, parent: str, sample: str, label: str) -> str:
        return struct_sql(
            field_no=str(field_no),
            name=name,
            parent=literal(parent),
            sample_data=sample,
            data_type=literal(label),
        )

    value = _anchor_value_sql(slot, root_col)
    sample = f"coalesce({text_sql(value, slot.dtype)}, '')" if slot.is_scalar else "''"
    slot_sql = f"array({record_sql(_name_sql(slot, root_col), _parent_label(slot), sample, slot.label)})"
    if slot.is_field:
        yield slot_sql
    elif slot.is_scalar:
        yield f"if({value} IS NULL, array(), {slot_sql})"

    def map_records_sql(map_slot: Slot, map_sql: str, path: str) -> str:
        entry = f"_entry{len(map_slot.route)}"
        name = (
            f"concat({path}, '.', {text_sql(f'{entry}.key', map_slot.dtype.keyType)})"
        )
        records = value_records_sql(map_slot.children[0], f"{entry}.value", name)
        per_entry = f"transform(map_entries({map_sql}), {entry} -> {records})"
        return f"coalesce(flatten({per_entry}), array())"

    def value_records_sql(value_slot: Slot, expr: str, path: str) -> str:
        text = text_sql(expr, value_slot.dtype) if value_slot.is_scalar else "''"
        value_record = record_sql(
            path, value_slot.enclosing_field.step, text, value_slot.label
        )
        arrays = [
            f"array({value_record})" if _has_full_record(value_slot) else "array()"
        ]
        for child in value_slot.children:
            if child.step is CollectionStep.MAP_VALUE:
                arrays.append(map_records_sql(value_slot, expr, path))
            elif child.step is CollectionStep.ELEMENT:
                arrays.append(value_records_sql(child, f"get({expr}, 0)", path))
            else:
                child_path = f"concat({path}, {literal('.' + child.step)})"
                arrays.append(
                    value_records_sql(child, f"{expr}.{quote(child.step)}", child_path)
                )
        return f"concat({', '.join(arrays)})"

    if isinstance(slot.dtype, MapType):
        map_sql = (
            value
            if slot.is_field
            else merged_map_sql(_anchor_value_sql(slot.holder, root_col))
        )
        yield f"if({value} IS NULL, array(), {map_records_sql(slot, map_sql, literal(slot.path))})"


def _name_sql(slot: Slot, root_col: str) -> str:
    """Build SQL for the slot's path, omitting the parent segment for a string in a null struct."""
    parent = slot.holder
    if not (
        isinstance(slot.dtype, StringType)
        and slot.is_field
        and parent
        and parent.is_field
    ):
        return literal(slot.path)
    short_path = literal(f"{parent.parent_path}.{slot.step}")
    return f"if({_anchor_value_sql(parent, root_col)} IS NULL, {short_path}, {literal(slot.path)})"


def _parent_label(slot: Slot) -> str:
    """Return the parent for reports: its name for strings, empty for maps, otherwise its path."""
    if slot.holder is None or isinstance(slot.dtype, MapType):
        return ""
    return (
        slot.enclosing_field.step
        if isinstance(slot.dtype, StringType)
        else slot.parent_path
    )


def full_records(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Build field records for fields of every type and for every map key in any row.

    Each scalar is sampled from its own first non-null value, and an array of scalars gets a second
    row for the element type. ``parent`` is always the full parent path. In an array of maps only
    the last entry for each key is used. Schema fields are sampled without exploding. Only map
    contents are exploded, and they stay distributed, since a map keyed by identifiers has as many
    paths as the table has rows.
    """
    slots = [slot for slot in all_slots(df.schema) if _has_full_record(slot)]
    static_slots = [slot for slot in slots if not slot.in_map]
    candidates = first_value_candidates(
        df, [slot for slot in static_slots if slot.is_scalar], order_by
    )
    static_records = sample_slots(candidates, static_slots, order_by).selectExpr(
        "field_no",
        "field_path AS name",
        "parent_path AS parent",
        "sample_data",
        "data_type",
    )
    if static_slots == slots:
        return static_records
    return static_records.unionByName(_map_content_records(df, order_by))


def _has_full_record(slot: Slot) -> bool:
    return slot.is_scalar or slot.step is not CollectionStep.ELEMENT


def _map_content_records(df: DataFrame, order_by: str | None) -> DataFrame:
    field_numbers = slot_numbers(df.schema)

    def build_cell(expr: SlotExpression) -> str | None:
        if not (expr.slot.in_map and _has_full_record(expr.slot)):
            return None
        return struct_sql(
            field_no=str(field_numbers[expr.slot.route]),
            name=expr.path,
            parent=expr.holder_path,
            sample_data=expr.text if expr.slot.is_scalar else literal(None),
            data_type=literal(expr.slot.label),
        )

    keyed_df = with_row_key(df, order_by)
    cells = explode_cells(
        keyed_df, build_cell, _RECORD_TYPE, keep=[ROW_KEY], merge_maps=True
    )
    first_sql = f"min(struct({ROW_KEY}, cell_no, sample_data)) FILTER (WHERE sample_data IS NOT NULL)"
    return cells.groupBy("name", "data_type").agg(
        F.min("field_no").alias("field_no"),
        F.min("parent").alias("parent"),
        F.expr(f"coalesce(({first_sql}).sample_data, '') AS sample_data"),
    )
