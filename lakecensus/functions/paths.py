"""Parse and normalize field paths such as ``.pax_array.passport.docNum``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substring_index,
    transform,
    translate,
)

# Matches between a lowercase and an uppercase letter, as in "docNum".
CAMEL_CASE_BOUNDARY = "(?<=[a-z])(?=[A-Z])"
# Detects path segments that are identifiers, such as a card number used as a map key.
IDENTIFIER_DIGITS = "[0-9]{6}"


def source_element(path: Column | str) -> Column:
    """Strip one leading dot from the path, if present."""
    return regexp_replace(path, "^[.]", "")


def normalize_path(path: Column | str) -> Column:
    """Lowercase the path and strip its leading dot, for comparison across datasets."""
    return source_element(lower(path))


def attribute(path: Column | str) -> Column:
    """Return the last path segment, or the whole path if it has no dot."""
    return substring_index(path, ".", -1)


def holder(path: Column | str) -> Column:
    """Return the parent segment, or an empty string for a top-level field."""
    return attribute(regexp_replace(path, r"(^|[.])[^.]*\z", ""))


def term(path: Column | str) -> Column:
    """Normalize the last segment so that ``firstName`` and ``FIRST_NAME`` map to the same term."""
    return translate(lower(attribute(path)), "_ ", "")


def words(path: Column | str, min_length: int = 1) -> Column:
    """Tokenize the path into lowercase runs of ASCII letters, splitting at camelCase boundaries."""
    delimited = regexp_replace(path, f"[^A-Za-z]+|{CAMEL_CASE_BOUNDARY}", " ")
    return regexp_extract_all(lower(delimited), lit(f"[a-z]{{{min_length},}}"), 0)


def path_pattern(path: Column | str) -> Column:
    """Replace every identifier segment in the path with ``*``."""
    return regexp_replace(path, f"(?<![^.])[^.]*?{IDENTIFIER_DIGITS}[^.]*", "*")


def self_and_ancestors(path: Column | str) -> Column:
    """Return the path and each of its prefixes that ends before a dot."""
    depths = sequence(lit(1), regexp_count(path, lit("[.]")) + 1)
    return transform(
        depths, lambda n: call_function("substring_index", path, lit("."), n)
    )
