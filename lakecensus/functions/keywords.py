"""Keyword rules that flag likely personal data (PII) based on field paths."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, when

from lakecensus.functions.paths import CAMEL_CASE_BOUNDARY
from lakecensus.functions.sql_text import any_of_sql, array_sql, literal, quote
from lakecensus.functions.types import is_assessed

LIST_KINDS = ("prefix", "suffix", "parent")

# Inserted before each word of a path to anchor keyword matches at word starts.
_WORD_BOUNDARY_MARKER = "\x01"


@dataclass(frozen=True)
class Keywords:
    """Three lists of lowercase keywords, matched literally against the lowercased path.

    A path is flagged as personal data if either rule matches:

    * the *pair* rule: the path contains a prefix and a suffix. Despite their names, both match as
      substrings, in either order, and may overlap, so ``.secondName`` and ``.dob`` match;
    * the *parent* rule: a parent keyword starts before the last dot and a suffix starts at or after
      it, so ``.phone.num`` matches and ``.phoneNumber`` does not.

    Methods that return a ``Column`` take column names as arguments.
    """

    prefixes: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = ()
    parents: tuple[str, ...] = ()

    @classmethod
    def parse(
        cls, prefixes: str | None, suffixes: str | None, parents: str | None
    ) -> Keywords:
        """Parse comma-separated lists: trim, lowercase, deduplicate and drop empty items."""
        return cls(_parse_list(prefixes), _parse_list(suffixes), _parse_list(parents))

    def by_kind(self) -> dict[str, tuple[str, ...]]:
        """Return the keyword lists, keyed by the names used in reports."""
        return dict(zip(LIST_KINDS, (self.prefixes, self.suffixes, self.parents)))

    def matches(self, path: str) -> bool:
        """Evaluate the rules for a path known at planning time, so that scans can prune fields."""
        lowered = path.lower()
        last_dot = lowered.rfind(".")
        has_prefix = any(keyword in lowered for keyword in self.prefixes)
        has_parent = any(
            0 <= lowered.find(keyword) < last_dot for keyword in self.parents
        )
        search_text = (
            lowered if has_prefix else lowered[last_dot:] if has_parent else ""
        )
        return any(keyword in search_text for keyword in self.suffixes)

    def personal_sql(self, path_sql: str) -> str:
        """Return the rules as a SQL predicate on ``path_sql``, for use in larger expressions."""
        lowered = f"lower({path_sql})"
        has_prefix = any_of_sql(
            _contains_sql(lowered, keyword) for keyword in self.prefixes
        )
        has_suffix = any_of_sql(
            _contains_sql(lowered, keyword) for keyword in self.suffixes
        )
        has_parent = any_of_sql(
            _contains_before_last_dot_sql(lowered, keyword) for keyword in self.parents
        )
        has_leaf_suffix = any_of_sql(
            _contains_from_last_dot_sql(lowered, keyword) for keyword in self.suffixes
        )
        # Check the suffix first to short-circuit: both rules need one and most paths have none.
        return (
            f"({has_suffix} AND ({has_prefix} OR ({has_parent} AND {has_leaf_suffix})))"
        )

    def is_personal(self, path: str = "field_path") -> Column:
        """Check whether the path matches either personal-data rule."""
        return expr(self.personal_sql(quote(path)))

    def is_personal_at_word_starts(self, path: str = "field_path") -> Column:
        """Check whether the path matches either rule with keywords anchored at word starts.

        A word starts at the first character, after anything but an ASCII letter, and at a
        camelCase boundary. A match may end mid-word or span a camelCase boundary.
        """
        sanitized_path = (
            f"replace({quote(path)}, {literal(_WORD_BOUNDARY_MARKER)}, ' ')"
        )
        word_start = literal(f"(?<![A-Za-z])(?!\\p{{Cs}})|{CAMEL_CASE_BOUNDARY}")
        marked_path = f"lower(regexp_replace({sanitized_path}, {word_start}, {literal(_WORD_BOUNDARY_MARKER)}))"

        def match_word_start_sql(keywords: Iterable[str], lookahead: str = "") -> str:
            keyword_patterns = (
                f"{_WORD_BOUNDARY_MARKER}?".join(f"\\x{{{ord(c):x}}}" for c in k)
                for k in keywords
            )
            pattern = f"(?s){_WORD_BOUNDARY_MARKER}{lookahead}(?:{'|'.join(keyword_patterns) or '(?!)'})"
            return f"{marked_path} RLIKE {literal(pattern)}"

        has_pair = f"{match_word_start_sql(self.prefixes)} AND {match_word_start_sql(self.suffixes)}"
        has_parent = match_word_start_sql(self.parents, lookahead="(?=.+[.])")
        has_leaf_suffix = match_word_start_sql(self.suffixes, lookahead="(?!.+[.])")
        return expr(f"({has_pair}) OR ({has_parent} AND {has_leaf_suffix})")

    def path_flag(self, path: str = "field_path") -> Column:
        """Return ``Y`` if the path matches a rule, otherwise ``N``, regardless of field type."""
        return expr(f"if({self.personal_sql(quote(path))}, 'Y', 'N')")

    def field_flag(self, path: str = "field_path", label: str = "data_type") -> Column:
        """Return the path flag for strings, ints and bigints, otherwise ``-`` (not assessed)."""
        return when(is_assessed(label), self.path_flag(path)).otherwise("-")

    def evidence(self, path: str = "field_path") -> dict[str, Column]:
        """Return a sorted array of the matching keywords for each rule condition."""
        lowered = f"lower({quote(path)})"
        conditions = {
            "prefixes": (self.prefixes, _contains_sql),
            "suffixes": (self.suffixes, _contains_sql),
            "parents": (self.parents, _contains_before_last_dot_sql),
            "leaf_suffixes": (self.suffixes, _contains_from_last_dot_sql),
        }
        matched_keywords = {}
        for name, (keywords, build_predicate) in conditions.items():
            match_exprs = (
                f"if({build_predicate(lowered, k)}, {literal(k)}, '')"
                for k in sorted(keywords)
            )
            matched_keywords[name] = array_remove(
                expr(array_sql([*match_exprs, literal("")])), ""
            )
        return matched_keywords


def _parse_list(text: str | None) -> tuple[str, ...]:
    items = (item.strip(" ").lower() for item in (text or "").split(","))
    return tuple(dict.fromkeys(item for item in items if item))


def _contains_sql(lowered: str, keyword: str) -> str:
    return f"contains({lowered}, {literal(keyword)})"


def _contains_before_last_dot_sql(lowered: str, keyword: str) -> str:
    last_dot = f"length({lowered}) - length(substring_index({lowered}, '.', -1))"
    return f"({_contains_sql(lowered, keyword)} AND instr({lowered}, {literal(keyword)}) < {last_dot})"


def _contains_from_last_dot_sql(lowered: str, keyword: str) -> str:
    last_segment = f"'.' || substring_index({lowered}, '.', -1)"
    return (
        f"(contains({lowered}, '.') AND contains({last_segment}, {literal(keyword)}))"
    )


# Default prefix, suffix and parent keywords, suited to passenger and contact data.
DEFAULT_KEYWORDS = Keywords.parse(
    prefixes="first,last,middle,full,pass,doc,con,pax,date,email,dob",
    suffixes="nam,num,birth,email,dob",
    parents="passport,passenger,contact,phone",
)
