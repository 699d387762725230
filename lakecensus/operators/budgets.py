"""Coverage reports to help choose a row budget for sampling.

In this module, rows are ordered by ``id_column``, and rows with the same ID are duplicates.
Duplicates count against the budget like any other row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import (
    any_of_sql,
    array_sql,
    literal,
    quote,
    struct_sql,
)
from lakecensus.functions.types import is_container
from lakecensus.operators.field_records import first_value_records
from lakecensus.operators.flatten import filled_paths
from lakecensus.operators.partitioning import (
    deduplicate_by_key,
    join_lookup,
    repartition_small_input,
)
from lakecensus.operators.sampling import first_rows, first_rows_per_group


def column_anchors(df: DataFrame, id_column: str, group_by: Sequence[str]) -> DataFrame:
    """Find each column's anchor row per group, and the row budget needed to reach it.

    The anchor is the first row with a non-null value, which supplies the column's sample.
    ``anchor_is_empty`` flags an empty string, array or map, or a struct of nulls. All three
    results are null if the column is entirely null within the group.
    """
    row_id = quote(id_column)
    group_key = _group_sql(group_by)
    anchor_aggs = []
    rank_aggs = []
    result_structs = []
    for index, field in enumerate(df.schema.fields):
        column = quote(field.name)
        anchor = f"min(if({column} IS NOT NULL, {row_id}, NULL))"
        first_empty = (
            f"min(if({_is_empty_sql(column, field.dataType)}, {row_id}, NULL))"
        )
        anchor_aggs += [
            f"{anchor} AS anchor{index}",
            f"if({anchor} IS NOT NULL, {anchor} <=> {first_empty}, NULL) AS empty{index}",
        ]
        rank_aggs += [
            f"max(anchor{index}) AS anchor{index}",
            f"max(empty{index}) AS empty{index}",
            f"1 + sum(CAST(_id < anchor{index} AS INT)) AS needed{index}",
        ]
        result_structs.append(
            struct_sql(
                column_name=literal(field.name),
                anchor_id=f"anchor{index}",
                anchor_is_empty=f"empty{index}",
                budget_needed=f"needed{index}",
            )
        )
    anchors = df.groupBy(*map(quote, group_by)).agg(*map(expr, anchor_aggs))
    anchors = anchors.selectExpr(group_key, "*").drop(*group_by)
    # Rank each anchor by counting the rows with a lower ID, which avoids sorting each group.
    return (
        join_lookup(df.selectExpr(group_key, f"{row_id} AS _id"), anchors, ["_group"])
        .groupBy("_group")
        .agg(*map(expr, rank_aggs))
        .selectExpr("_group.*", f"inline({array_sql(result_structs)})")
    )


def _is_empty_sql(value: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return f"{value} = ''"
    if isinstance(dtype, (ArrayType, MapType)):
        return f"size({value}) = 0"
    if isinstance(dtype, StructType):
        any_non_null = any_of_sql(
            f"{value}.{quote(name)} IS NOT NULL" for name in dtype.names
        )
        return f"{value} IS NOT NULL AND NOT {any_non_null}"
    return "false"


def _group_sql(group_by: Sequence[str]) -> str:
    """Build SQL that packs the grouping columns into a struct for use as a null-safe join key."""
    return "struct(" + ", ".join(map(quote, group_by)) + ") AS _group"


def budget_coverage(
    df: DataFrame,
    id_column: str,
    group_by: Sequence[str],
    budgets: Sequence[int],
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Count covered and total field paths per group and budget, overall and for personal data."""
    group_key = _group_sql(group_by)
    ranked_rows = first_rows_per_group(
        df.select(*map(quote, group_by), col(quote(id_column)).alias("_id")),
        group_by,
        "_id",
        max(budgets),
    )
    cutoffs_sql = array_sql(
        struct_sql(
            budget=str(budget), last_id=f"max(if(row_no <= {budget}, _id, NULL))"
        )
        for budget in budgets
    )
    cutoffs = ranked_rows.groupBy(expr(group_key)).agg(
        expr(f"{cutoffs_sql} AS reaches")
    )
    paths = (
        filled_paths(repartition_small_input(df), [*group_by, id_column])
        .groupBy(*map(quote, group_by), "field_path")
        .agg(F.min(quote(id_column)).alias("first_id"))
        .select(expr(group_key), "first_id", keywords.is_personal().alias("personal"))
    )
    return (
        join_lookup(paths, cutoffs, ["_group"])
        .selectExpr("_group.*", "first_id", "personal", "inline(reaches)")
        .groupBy(*map(quote, group_by), "budget")
        .agg(
            expr("count_if(first_id <= last_id) AS found_paths"),
            expr("count(*) AS total_paths"),
            expr("count_if(personal AND first_id <= last_id) AS found_personal"),
            expr("count_if(personal) AS total_personal"),
        )
    )


def find_unsampled_paths(
    df: DataFrame, id_column: str, budget: int, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return populated paths that have no sample in a first-value inventory of ``budget`` rows.

    ``gap_kind`` is ``unsampled`` if the path appears in that inventory and ``unlisted`` otherwise.
    """
    inventory_paths = (
        first_value_records(first_rows(df, budget, id_column), id_column)
        .filter(~is_container())
        .groupBy(col("name").alias("field_path"))
        .agg(expr("count_if(sample_data != '') > 0 AS sampled"))
    )
    populated_paths = (
        filled_paths(deduplicate_by_key(df, [id_column]), empty_fills=False)
        .groupBy("field_path")
        .agg(count("*").alias("records"))
    )
    return (
        populated_paths.join(inventory_paths, "field_path", "left")
        .filter("sampled IS NOT TRUE")
        .select(
            "field_path",
            expr("if(sampled IS NULL, 'unlisted', 'unsampled') AS gap_kind"),
            "records",
            keywords.path_flag().alias("personal_data"),
        )
    )
