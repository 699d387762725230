"""Build a single expression that flattens a record with arbitrarily nested arrays and maps.

The caller supplies a callback that builds a *cell* (any SQL value, usually a struct) for each slot.
Exploding the resulting array flattens a table in a single scan, without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import ArrayType, MapType, StructType

from lakecensus.functions.slots import Slot, CollectionStep, column_slots
from lakecensus.functions.sql_text import array_sql, literal, quote
from lakecensus.functions.types import text_sql


@dataclass(frozen=True)
class SlotExpression:
    """A reference to a slot within one record. All fields except ``slot`` hold SQL expressions."""

    slot: Slot
    value: str
    map_keys: tuple[str, ...] = ()
    positions: tuple[str, ...] = ()

    @property
    def text(self) -> str:
        """SQL for the value as a string."""
        return text_sql(self.value, self.slot.dtype)

    @property
    def path(self) -> str:
        """SQL for the path, with each field name and map key prefixed by a dot."""
        return self._path_along(self.slot.route)

    @property
    def holder_path(self) -> str:
        """SQL for the path of the parent struct, array or map."""
        return self._path_along(self.slot.route[:-1])

    def _path_along(self, route: tuple[str | CollectionStep, ...]) -> str:
        parts = []
        static_path = ""
        keys = iter(self.map_keys)
        for step in route:
            if step is CollectionStep.MAP_VALUE:
                parts += [literal(static_path + "."), next(keys)]
                static_path = ""
            elif step is not CollectionStep.ELEMENT:
                static_path += f".{step}"
        if not parts:
            return literal(static_path)
        return (
            "concat("
            + ", ".join(parts + [literal(static_path)] if static_path else parts)
            + ")"
        )


CellBuilder = Callable[[SlotExpression], "str | None"]


def cells_sql(
    schema: StructType, build_cell: CellBuilder, *, merge_maps: bool = False
) -> str | None:
    """Return SQL for the array of a record's cells, or ``None`` if no slot produces a cell.

    ``build_cell`` is called for every slot and returns ``None`` to skip it. Null values and the
    fields of null structs are also visited. An empty array under a map key is treated as a single
    null element, so every slot under that key is emitted. Cells with the same path are ordered by
    array index. With ``merge_maps``, an array of maps is merged into one map that keeps the last
    value for each key.
    """
    columns = [SlotExpression(slot, quote(slot.step)) for slot in column_slots(schema)]
    return _collect_cells_sql(columns, build_cell, merge_maps)


def merged_map_sql(maps: str) -> str:
    """Return SQL that merges an array of maps, keeping the last value per key even if it is null."""
    retained_entries = (
        "map_filter(_merged, (_key, _value) -> NOT map_contains_key(_next, _key))"
    )
    merge_sql = f"coalesce(map_concat({retained_entries}, _next), _next, _merged)"
    remaining_maps = f"slice({maps}, 2, greatest(size({maps}), 0))"
    return (
        f"aggregate({remaining_maps}, get({maps}, 0), (_merged, _next) -> {merge_sql})"
    )


def _collect_cells_sql(
    exprs: Iterable[SlotExpression], build_cell: CellBuilder, merge_maps: bool
) -> str | None:
    expanded = [subexpr for expr in exprs for subexpr in _expand_structs(expr)]
    direct_cells = [sql for sql in map(build_cell, expanded) if sql]
    nested_cells = [
        sql
        for expr in expanded
        for sql in _collection_cells_sql(expr, build_cell, merge_maps)
    ]
    return _concat_arrays_sql(
        [array_sql(direct_cells), *nested_cells] if direct_cells else nested_cells
    )


def _concat_arrays_sql(arrays: list[str]) -> str | None:
    if len(arrays) > 1:
        return "concat(" + ", ".join(arrays) + ")"
    return arrays[0] if arrays else None


def _expand_structs(expr: SlotExpression) -> list[SlotExpression]:
    """Return ``expr`` and its nested struct fields, without descending into arrays or maps."""
    expanded = [expr]
    for child in expr.slot.children:
        if child.is_field:
            value = f"{expr.value}.{quote(child.step)}"
            expanded += _expand_structs(replace(expr, slot=child, value=value))
    return expanded


def _collection_cells_sql(
    expr: SlotExpression, build_cell: CellBuilder, merge_maps: bool
) -> list[str]:
    """Return SQL arrays of the cells inside an array or map, or an empty list for other types."""
    arrays = []
    if isinstance(expr.slot.dtype, ArrayType):
        arrays = _array_cells_sql(expr, build_cell, merge_maps)
    elif isinstance(expr.slot.dtype, MapType):
        arrays = _map_cells_sql(expr, build_cell, merge_maps)
    # Coalesce so that one null collection does not make the whole concatenated array null.
    return [f"coalesce({sql}, array())" for sql in arrays]


def _array_cells_sql(
    array_expr: SlotExpression, build_cell: CellBuilder, merge_maps: bool
) -> list[str]:
    (slot,) = array_expr.slot.children
    if merge_maps and isinstance(slot.dtype, MapType):
        merged = replace(array_expr, slot=slot, value=merged_map_sql(array_expr.value))
        return _map_cells_sql(merged, build_cell, merge_maps)

    item = f"_item{len(slot.route)}"
    index = f"_index{len(slot.route)}"
    arrays = []
    # Traverse an array of structs as one array per field to allow nested column pruning.
    for column in _expand_structs(replace(array_expr, slot=slot)):
        element = SlotExpression(
            column.slot, item, array_expr.map_keys, (*array_expr.positions, index)
        )
        padded = f"if(size({column.value}) > 0, {column.value}, array(NULL))"
        transform_args = f"{padded if slot.in_map else column.value}, ({item}, {index})"
        if element_cell := build_cell(element):
            arrays.append(f"transform({transform_args} -> {element_cell})")
        if nested_cells := _concat_arrays_sql(
            _collection_cells_sql(element, build_cell, merge_maps)
        ):
            arrays.append(f"flatten(transform({transform_args} -> {nested_cells}))")
    return arrays


def _map_cells_sql(
    map_expr: SlotExpression, build_cell: CellBuilder, merge_maps: bool
) -> list[str]:
    (slot,) = map_expr.slot.children
    item = f"_item{len(slot.route)}"
    key = text_sql(f"{item}.key", map_expr.slot.dtype.keyType)
    entry = SlotExpression(
        slot, f"{item}.value", (*map_expr.map_keys, key), map_expr.positions
    )
    body = (
        build_cell(entry)
        if slot.is_scalar
        else _collect_cells_sql([entry], build_cell, merge_maps)
    )
    if body is None:
        return []
    cells = f"transform(map_entries({map_expr.value}), {item} -> {body})"
    return [cells if slot.is_scalar else f"flatten({cells})"]
