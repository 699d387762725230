"""Model a schema as a tree of *slots*: columns, struct fields, array elements and map values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lakecensus.functions.sql_text import quote
from lakecensus.functions.types import CONTAINER_TYPES, type_label


class CollectionStep(Enum):
    """A traversal step into an array or map. Its value is the suffix added to the schema path."""

    ELEMENT = ""
    MAP_VALUE = ".*"


@dataclass(frozen=True, eq=False)
class Slot:
    """A schema tree node: a column, a struct field, an array's elements or a map's values."""

    step: str | CollectionStep
    dtype: DataType
    holder: Slot | None = None

    @property
    def is_field(self) -> bool:
        """Whether the slot is a named column or struct field."""
        return isinstance(self.step, str)

    @property
    def is_scalar(self) -> bool:
        """Whether the slot is a scalar rather than a struct, array or map."""
        return not isinstance(self.dtype, CONTAINER_TYPES)

    @property
    def in_map(self) -> bool:
        """Whether the slot is nested in a map, so its concrete paths depend on keys in the data."""
        return CollectionStep.MAP_VALUE in self.route

    @property
    def label(self) -> str:
        """The slot's type label."""
        return type_label(self.dtype)

    @cached_property
    def route(self) -> tuple[str | CollectionStep, ...]:
        """The traversal steps from the schema root to this slot."""
        return (*(self.holder.route if self.holder else ()), self.step)

    @property
    def path(self) -> str:
        """The path of dot-prefixed field names. Arrays add no segment and map values add ``.*``."""
        return "".join(
            s.value if isinstance(s, CollectionStep) else f".{s}" for s in self.route
        )

    @property
    def enclosing_field(self) -> Slot | None:
        """The nearest named ancestor, or ``None`` for a top-level column."""
        if self.holder is None or self.holder.is_field:
            return self.holder
        return self.holder.enclosing_field

    @property
    def parent_path(self) -> str:
        """The path of the enclosing field, or an empty string for a top-level column."""
        return self.enclosing_field.path if self.holder else ""

    @cached_property
    def children(self) -> list[Slot]:
        """The direct child slots, in schema order."""
        if isinstance(self.dtype, StructType):
            return [
                Slot(field.name, field.dataType, self) for field in self.dtype.fields
            ]
        if isinstance(self.dtype, ArrayType):
            return [Slot(CollectionStep.ELEMENT, self.dtype.elementType, self)]
        if isinstance(self.dtype, MapType):
            return [Slot(CollectionStep.MAP_VALUE, self.dtype.valueType, self)]
        return []

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in depth-first pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def first_value_sql(self) -> str:
        """Return SQL for a record's first non-null value in this slot, by index, outermost first."""
        value, loops = self._loops()
        for items, item in reversed(loops):
            values = (
                items if value == item else f"transform({items}, {item} -> {value})"
            )
            value = f"get(array_compact({values}), 0)"
        return value

    def has_value_sql(self) -> str:
        """Return a SQL predicate: true if the slot has a non-null value, otherwise false or null."""
        value, loops = self._loops()
        predicate = f"{value} IS NOT NULL"
        for items, item in reversed(loops):
            predicate = f"exists({items}, {item} -> {predicate})"
        return predicate

    def _loops(self) -> tuple[str, list[tuple[str, str]]]:
        """Return the value's SQL and its (array, lambda variable) pairs, outermost first."""
        value, loops = quote(self.route[0]), []
        for step in self.route[1:]:
            if isinstance(step, CollectionStep):
                items = (
                    f"map_values({value})"
                    if step is CollectionStep.MAP_VALUE
                    else value
                )
                value = f"_item{len(loops)}"
                loops.append((items, value))
            elif loops:
                # Project the field from the whole array to allow nested column pruning.
                loops[-1] = f"{loops[-1][0]}.{quote(step)}", value
            else:
                value = f"{value}.{quote(step)}"
        return value, loops


def column_slots(schema: StructType) -> list[Slot]:
    """Return one slot per top-level column."""
    return [Slot(field.name, field.dataType) for field in schema.fields]


def all_slots(schema: StructType) -> list[Slot]:
    """Return every slot in the schema, depth-first in schema order."""
    return [slot for column in column_slots(schema) for slot in column.walk()]


def slot_numbers(schema: StructType) -> dict[tuple[str | CollectionStep, ...], int]:
    """Map each slot's route to its index in ``all_slots``. Reports list fields in this order."""
    return {slot.route: index for index, slot in enumerate(all_slots(schema))}
