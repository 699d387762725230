"""Applying the keyword rule to a stored catalog, explaining its flags and tuning its keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lower,
    split,
    trim,
    when,
)

from lakecensus.functions import paths
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, LIST_KINDS, Keywords
from lakecensus.functions.sql_text import array_sql, literal
from lakecensus.functions.types import is_assessed
from lakecensus.operators.catalog import FIELD_KEY, current_fields
from lakecensus.operators.frames import constant_frame, settings_blocks, union_all

# Columns holding the comma-separated prefix, suffix and parent lists of a proposed keyword set.
_LIST_COLUMNS = ("prfx_set", "sfx_set", "par_att_set")

# The two rules as SQL predicates over the arrays returned by ``Keywords.evidence``.
_BY_PAIR = "size(prefixes) > 0 AND size(suffixes) > 0"
_BY_PARENT = "size(parents) > 0 AND size(leaf_suffixes) > 0"


def classify(fields: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS) -> DataFrame:
    """Add ``source_element``, ``attribute`` and ``personal_data`` to a DataFrame of typed paths."""
    return fields.withColumns(
        {
            "source_element": paths.source_element("field_path"),
            "attribute": paths.attribute("field_path"),
            "personal_data": keywords.field_flag(),
        }
    )


def explain_flags(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return each assessed path with its matching keywords and the rules they satisfy."""
    evidence = keywords.evidence()
    return (
        catalog.filter(is_assessed())
        .select("field_path")
        .distinct()
        .withColumns(evidence)
        .selectExpr(
            "field_path",
            *(f"array_join({name}, ',') AS {name}" for name in evidence),
            f"{_BY_PAIR} AS by_pair",
            f"{_BY_PARENT} AS by_parent",
        )
        .withColumn("personal_data", expr("if(by_pair OR by_parent, 'Y', 'N')"))
    )


def _assessed_fields(catalog: DataFrame) -> DataFrame:
    return current_fields(catalog).filter(is_assessed())


def keyword_contributions(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Count per list and keyword the matching fields, those flagged, and those it alone flags."""
    entries = [
        (kind, keyword)
        for kind, words in keywords.by_kind().items()
        for keyword in words
    ]
    entries_sql = array_sql(
        f"struct({literal(kind)}, {literal(word)})" for kind, word in entries
    )
    entries_sql = (
        f"CAST({entries_sql} AS ARRAY<STRUCT<list_kind STRING, keyword STRING>>)"
    )
    is_personal = expr(f"({_BY_PAIR}) OR ({_BY_PARENT})")
    column_kinds = zip(
        ("prefixes", "suffixes", "parents", "leaf_suffixes"), (*LIST_KINDS, "suffix")
    )
    evidence_without_keyword = {
        column: expr(
            f"if(list_kind = '{kind}', array_remove({column}, keyword), {column})"
        )
        for column, kind in column_kinds
    }
    counts = (
        _assessed_fields(catalog)
        .groupBy(lower("field_path").alias("lowered"))
        .agg(count("*").alias("fields"))
        .withColumns(keywords.evidence("lowered"))
        .withColumn("flagged", is_personal)
        .selectExpr(
            "*",
            f"inline(filter({entries_sql}, entry -> contains(lowered, entry.keyword)))",
        )
        .withColumns(evidence_without_keyword)
        .withColumn("still_flagged", is_personal)
        .groupBy("list_kind", "keyword")
        .agg(
            expr("sum(fields) AS hit_fields"),
            expr("sum(if(flagged, fields, 0)) AS flagged_fields"),
            expr(
                "sum(if(flagged AND NOT still_flagged, fields, 0)) AS decisive_fields"
            ),
        )
    )
    entries_df = constant_frame(
        catalog.sparkSession, entries, list_kind="string", keyword="string"
    )
    return entries_df.join(counts, ["list_kind", "keyword"], "left").fillna(0)


def midword_flags(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Find flagged paths that would be unflagged if keywords matched only at word starts."""
    return (
        _assessed_fields(catalog)
        .filter(keywords.is_personal())
        .groupBy("field_path")
        .agg(count_distinct("dataset_id").alias("datasets"))
        # Referencing the count blocks predicate pushdown, so the costly check runs once per path.
        .filter(when(col("datasets") > 0, ~keywords.is_personal_at_word_starts()))
    )


def near_misses(catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS) -> DataFrame:
    """Find unflagged attributes nested under a parent keyword or containing a suffix keyword."""
    miss_kind = """
        CASE WHEN size(parents) > 0 THEN 'parent_only'
             WHEN exists(suffixes, suffix -> contains(attribute, suffix)) THEN 'suffix_only'
        END"""
    return (
        _assessed_fields(catalog)
        .filter(~keywords.is_personal())
        .withColumns(
            {"attribute": lower(paths.attribute("field_path")), **keywords.evidence()}
        )
        .withColumn("miss_kind", expr(miss_kind))
        .filter("miss_kind IS NOT NULL")
        .groupBy("attribute", "miss_kind")
        .agg(count("*").alias("fields"), count_distinct("dataset_id").alias("datasets"))
    )


def flag_changes(
    catalog: DataFrame, keyword_sets: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Find the current assessed fields whose flag would change under each proposed keyword set.

    One expression takes the proposals as data, so a pass evaluates thousands without a join.
    """
    list_exprs = (
        f"array_remove(transform(split(nvl({column}, ''), ','), k -> lower(trim(k))), '') AS {kind}"
        for kind, column in zip(LIST_KINDS, _LIST_COLUMNS)
    )
    rule_sql = """
        exists(s.suffix, k -> contains(lowered, k)) AND (
            exists(s.prefix, k -> contains(lowered, k))
            OR exists(s.parent, k -> instr(lowered, k) BETWEEN 1 AND last_dot - 1)
               AND exists(s.suffix, k -> contains(substring(lowered, last_dot), k)))"""
    fields = (
        _assessed_fields(catalog)
        .withColumns(
            {"personal": keywords.is_personal(), "lowered": lower("field_path")}
        )
        .withColumn("last_dot", length("lowered") - length(paths.attribute("lowered")))
    )
    return union_all(
        fields.selectExpr(
            "*", f"filter({proposals}, s -> ({rule_sql}) != personal) AS dissenters"
        )
        .selectExpr(
            "explode_outer(dissenters.set_name) AS set_name",
            *FIELD_KEY,
            "if(personal, 'Y', 'N') AS old_flag",
            "if(personal, 'N', 'Y') AS new_flag",
        )
        .filter("set_name IS NOT NULL")
        for proposals in settings_blocks(
            keyword_sets.selectExpr("set_name", *list_exprs)
        )
    )


def keyword_coverage(catalog: DataFrame, keyword_sets: DataFrame) -> DataFrame:
    """Report each proposed keyword's mentions, normalization and distinct matching path count."""
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in zip(LIST_KINDS, _LIST_COLUMNS)
    )
    proposed = (
        keyword_sets.selectExpr(
            "set_name", f"stack(3, {stack_args}) AS (list_kind, items)"
        )
        .withColumn("item", explode(split("items", ",")))
        .withColumn("keyword", lower(trim("item")))
        .filter("keyword != ''")
    )
    paths_df = (
        catalog.select("field_path").distinct().selectExpr("lower(field_path) AS path")
    )
    matches = union_all(
        paths_df.selectExpr(
            f"inline(filter({batch_sql}, word -> contains(path, word.keyword)))"
        )
        for batch_sql in settings_blocks(proposed.select("keyword").distinct())
    )
    match_counts = matches.groupBy("keyword").agg(count("*").alias("matching_paths"))
    return (
        proposed.groupBy("set_name", "list_kind", "keyword")
        .agg(
            count("*").cast("int").alias("mentions"),
            expr("bool_or(item != keyword) AS was_cleaned"),
        )
        .join(match_counts, "keyword", "left")
        .fillna(0, ["matching_paths"])
        .select(
            "set_name",
            "list_kind",
            "keyword",
            "mentions",
            "was_cleaned",
            "matching_paths",
        )
    )
