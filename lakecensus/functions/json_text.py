"""Extract fields from JSON documents and Avro schemas.

These Arrow UDFs are the only expressions that run in Python. Spark's JSON functions require a
known nesting depth, and its variant type rejects objects with duplicate keys.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {str: "string", float: "number", bool: "boolean"}
# Avro collection type -> (attribute holding its element type, path suffix).
_AVRO_COLLECTIONS = {"array": ("items", ""), "map": ("values", ".*")}


def json_scalars(text: Column | str) -> Column:
    """Return an array of ``(path, json_type, scalars)`` for a JSON object, otherwise null."""
    members = [
        ("path", pa.string()),
        ("json_type", pa.string()),
        ("scalars", pa.int64()),
    ]
    return _apply_json_udf(_count_scalars, members, text)


def avro_fields(text: Column | str) -> Column:
    """Return an array of ``(field_path, avro_type, depth)`` for a record schema, otherwise null."""
    members = [
        ("field_path", pa.string()),
        ("avro_type", pa.string()),
        ("depth", pa.int32()),
    ]
    return _apply_json_udf(_list_avro_fields, members, text)


def rejection_reason(text: Column | str) -> Column:
    """Return why no fields were found: ``too_deep`` to decode, ``not_json`` or ``wrong_shape``."""

    def get_reason(item: str | None) -> str:
        try:
            _create_decoder().decode(item or "")
        except RecursionError:
            return "too_deep"
        except ValueError:
            return "not_json"
        return "wrong_shape"

    def get_reasons(texts: pa.Array) -> pa.Array:
        return pa.array(map(get_reason, texts.to_pylist()), pa.string())

    return arrow_udf(get_reasons, "string")(text)


def _create_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)


def _apply_json_udf(
    extract: Callable[[dict], list[tuple] | None],
    members: list[tuple],
    text: Column | str,
) -> Column:
    result_type = pa.list_(pa.struct(members))

    def extract_batch(texts: pa.Array) -> pa.Array:
        decoder = _create_decoder()
        objects = (_decode_object(decoder, item) for item in texts.to_pylist())
        return pa.array(
            [None if item is None else extract(item) for item in objects], result_type
        )

    return arrow_udf(extract_batch, from_arrow_type(result_type))(text)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decode_object(decoder: json.JSONDecoder, text: str | None) -> dict | None:
    try:
        value = decoder.decode(text or "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, since JSON allows them but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _count_scalars(document: dict) -> list[tuple[str, str, int]]:
    counts: Counter = Counter()
    stack: list[tuple[str, Any]] = [("", document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(path, element) for element in value]
        elif value is not None:
            counts[_replace_lone_surrogates(path), _JSON_TYPES[type(value)]] += 1
    return [(*key, count) for key, count in counts.items()]


def _list_avro_fields(schema: dict) -> list[tuple[str, str, int]] | None:
    if schema.get("type") != "record" or not isinstance(schema.get("fields"), list):
        return None
    fields_by_path: dict[str, tuple[str, str, int]] = {}
    stack = [("", 0, "record", schema)]
    while stack:
        path, depth, type_name, definition = stack.pop()
        if type_name in _AVRO_COLLECTIONS:
            element_attr, segment = _AVRO_COLLECTIONS[type_name]
            stack.append(
                (
                    path + segment,
                    depth,
                    *_resolve_avro_type(definition.get(element_attr)),
                )
            )
        elif type_name == "record" and isinstance(definition.get("fields"), list):
            for field in definition["fields"]:
                if not isinstance(field, dict) or not isinstance(
                    field.get("name"), str
                ):
                    continue
                field_path = _replace_lone_surrogates(f"{path}.{field['name']}")
                field_type, field_definition = _resolve_avro_type(field.get("type"))
                if field_type is not None and field_path not in fields_by_path:
                    fields_by_path[field_path] = (
                        field_path,
                        _replace_lone_surrogates(field_type),
                        depth + 1,
                    )
                    stack.append((field_path, depth + 1, field_type, field_definition))
    return list(fields_by_path.values())


def _resolve_avro_type(avro_type: Any) -> tuple[str | None, dict]:
    """Return a type's name and definition, unwrapping nullable unions.

    Named type references are not resolved, so traversal of a recursive schema terminates.
    """
    definition: dict = {}
    while isinstance(avro_type, (list, dict)):
        if isinstance(avro_type, dict):
            definition, avro_type = avro_type, avro_type.get("type")
            continue
        branches = [branch for branch in avro_type if not _is_null_type(branch)]
        if len(branches) != 1:
            return "union", {}
        avro_type = branches[0]
    return (avro_type if isinstance(avro_type, str) else None), definition


def _is_null_type(avro_type: Any) -> bool:
    return (avro_type.get("type") if isinstance(avro_type, dict) else avro_type) in (
        "null",
        None,
    )
