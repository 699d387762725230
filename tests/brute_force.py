"""Brute-force Python reference implementations of the operators, using dictionaries as rows."""

import datetime
import math
from decimal import Decimal

import numpy as np
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from lakecensus.functions.keywords import DEFAULT_KEYWORDS
from lakecensus.functions.types import type_label

SAMPLED_TYPES = (StringType, IntegerType, LongType)
NESTED_TYPES = (StructType, ArrayType, MapType)


def is_personal(path, keywords=DEFAULT_KEYWORDS):
    text = path.lower()
    last_dot = text.rfind(".")

    def find_offsets(words):
        return [i for i in range(len(text)) if text.startswith(tuple(words), i)]

    has_keyword_pair = bool(
        find_offsets(keywords.prefixes) and find_offsets(keywords.suffixes)
    )
    suffix_in_leaf = any(i >= last_dot for i in find_offsets(keywords.suffixes))
    return has_keyword_pair or (
        any(i < last_dot for i in find_offsets(keywords.parents)) and suffix_in_leaf
    )


def flag(path, label="StringType"):
    if label.startswith(("StructType", "ArrayType", "MapType")):
        return "-"
    return "Y" if is_personal(path) else "N"


def as_text(value, dtype):
    if value is None or isinstance(dtype, NESTED_TYPES):
        return None
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, bytes):
        return value.hex().upper()
    if isinstance(value, datetime.datetime):
        return str(value).rstrip("0") if value.microsecond else str(value)
    if isinstance(value, float):
        return _float_text(np.float32(value) if isinstance(dtype, FloatType) else value)
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def _float_text(value):
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(value, trim="0")
    digits, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{digits}E{int(exponent)}"


def merge_map_array(maps):
    return {
        key: value for entries in maps or [] for key, value in (entries or {}).items()
    }


def walk_nodes(value, dtype, path="", *, merge_maps=False, keys=0):
    """Yield (path, type, value, is_element, map depth) for each nested node, depth first."""
    if isinstance(dtype, StructType):
        children = [
            (f"{path}.{f.name}", f.dataType, (value or {}).get(f.name)) for f in dtype
        ]
    elif isinstance(dtype, MapType):
        children = [
            (f"{path}.{key}", dtype.valueType, item)
            for key, item in (value or {}).items()
        ]
        keys += 1
    elif isinstance(dtype, ArrayType):
        should_merge = merge_maps and isinstance(dtype.elementType, MapType)
        items = [merge_map_array(value)] if should_merge else value or [None]
        children = [(path, dtype.elementType, item) for item in items]
    else:
        children = []
    for child_path, child_type, child in children:
        yield child_path, child_type, child, isinstance(dtype, ArrayType), keys
        yield from walk_nodes(
            child, child_type, child_path, merge_maps=merge_maps, keys=keys
        )


def values(row, schema, types=SAMPLED_TYPES):
    """Return (path, text) for each non-null value in the row whose type is in ``types``."""
    nodes = walk_nodes(row, schema)
    return [
        (p, str(v)) for p, t, v, _, _ in nodes if isinstance(t, types) and v is not None
    ]


def full_records(rows, schema):
    """Return (name, sample, type) for every field and map key in the ordered rows."""
    samples = {}
    for row in [*rows, None]:
        for path, dtype, value, is_element, _ in walk_nodes(
            row, schema, merge_maps=True
        ):
            key = path, type_label(dtype)
            if (
                not (is_element and isinstance(dtype, NESTED_TYPES))
                and samples.get(key) is None
            ):
                samples[key] = as_text(value, dtype)
    return [(path, sample or "", label) for (path, label), sample in samples.items()]


def _map_value_records(path, parent, value, dtype, name=None, is_element=False):
    is_nested = isinstance(dtype, NESTED_TYPES)
    next_parent = parent if name is None else name
    if not (is_nested and is_element):
        yield path, parent, "" if is_nested else as_text(value, dtype), type_label(
            dtype
        )
    if isinstance(dtype, StructType):
        for f in dtype:
            child = (value or {}).get(f.name)
            yield from _map_value_records(
                f"{path}.{f.name}", next_parent, child, f.dataType, f.name
            )
    elif isinstance(dtype, ArrayType):
        first = (value or [None])[0]
        yield from _map_value_records(
            path, next_parent, first, dtype.elementType, is_element=True
        )
    elif isinstance(dtype, MapType):
        for key, item in (value or {}).items():
            yield from _map_value_records(
                f"{path}.{key}", next_parent, item, dtype.valueType
            )


def first_value_records(rows, schema):
    """Return (name, parent, sample, type) from each column's first non-null value in row order."""

    def to_path(names):
        return "".join(f".{name}" for name in names)

    def get_first_non_null(column):
        return next((row[column] for row in rows if row[column] is not None), None)

    records = []
    queue = [((f.name,), f.dataType, get_first_non_null(f.name), False) for f in schema]
    for names, dtype, value, in_null_struct in queue:
        path = to_path(names)
        label = type_label(dtype)
        content = value
        element_type = dtype
        if isinstance(dtype, StringType):
            name = to_path(names[:-2] + names[-1:]) if in_null_struct else path
            records.append((name, "".join(names[-2:-1]), value or "", label))
        elif isinstance(dtype, SAMPLED_TYPES + NESTED_TYPES):
            parent = "" if isinstance(dtype, MapType) else to_path(names[:-1])
            records.append((path, parent, as_text(value, dtype) or "", label))
        if isinstance(dtype, ArrayType):
            content = (value or [None])[0]
            element_type = dtype.elementType
            if isinstance(element_type, StringType) and content is not None:
                records.append((path, names[-1], content, "StringType"))
            if isinstance(element_type, MapType) and content is not None:
                content = merge_map_array(value)
        if isinstance(element_type, MapType):
            for key, item in (content or {}).items():
                records += _map_value_records(
                    f"{path}.{key}", names[-1], item, element_type.valueType
                )
        if isinstance(element_type, StructType):
            is_null = element_type is dtype and value is None
            for f in element_type:
                queue.append(
                    ((*names, f.name), f.dataType, (content or {}).get(f.name), is_null)
                )
    return records


def inventory_rows(records, table=None, message=None, path=None, system=None):
    """Convert first-value records to the eleven-column inventory schema."""
    return [
        (name, parent, sample, label, table, name[1:], name.split(".")[-1])
        + (message, path, system, flag(name, label))
        for name, parent, sample, label in records
    ]


def report_rows(records, *labels):
    """Convert full or first-value records to the nine-column report schema."""
    return [
        (*labels, name.split(".")[-1], name[1:], sample, label, flag(name, label))
        for name, *_, sample, label in records
    ]


def group_rows(rows, *columns):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in columns), []).append(row)
    return groups
