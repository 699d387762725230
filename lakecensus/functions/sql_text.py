"""Helpers for quoting and building Spark SQL expression strings.

Expressions derived from a schema or a keyword list have thousands of nodes. Building them from
``Column`` objects takes several Py4J calls per node, while a SQL string takes one call in total.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence


def quote(name: str) -> str:
    """Quote ``name`` as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return a SQL string literal, escaping ``$`` to prevent ``${...}`` variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def struct_sql(**members: str) -> str:
    """Return SQL for a struct with the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in members.items())
        + ")"
    )


def array_sql(items: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return "array(" + ", ".join(items) + ")"


def constant_rows_sql(rows: Iterable[Sequence], **types: str) -> str:
    """Return SQL for a constant array of structs with the given field names and SQL types."""
    rows_json = json.dumps([dict(zip(types, row, strict=True)) for row in rows])
    fields_ddl = ", ".join(
        f"{quote(name)} {sql_type}" for name, sql_type in types.items()
    )
    return f"from_json({literal(rows_json)}, 'ARRAY<STRUCT<{fields_ddl}>>')"


def any_of_sql(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``. An empty input evaluates to false."""
    return "(" + (" OR ".join(conditions) or "false") + ")"
