"""Re-identification risk from unflagged fields acting as quasi-identifiers, alone or combined."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.slots import CollectionStep, all_slots
from lakecensus.functions.sql_text import array_sql, constant_rows_sql
from lakecensus.functions.types import text_sql
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.partitioning import repartition_small_input


def assess_reidentification_risk(
    df: DataFrame,
    left_out: Sequence[str] = (),
    keywords: Keywords = DEFAULT_KEYWORDS,
    *,
    max_set_size: int = 3,
    min_group_size: int = 5,
) -> DataFrame:
    """Compute k-anonymity statistics for each set of up to ``max_set_size`` candidate fields.

    Candidates are unflagged scalars outside arrays, maps and the ``left_out`` columns. A row counts
    towards a set only if all of the set's fields are non-null. Each set gets exact counts of those
    rows, their distinct value combinations, the rows with a unique combination, and the rows in
    groups smaller than ``min_group_size``. All sets share one scan of only the candidate fields.
    """
    candidates = [
        slot
        for slot in sorted(all_slots(df.schema), key=lambda slot: slot.path)
        if slot.is_scalar
        and slot.route[0] not in left_out
        and not keywords.matches(slot.path)
        if not any(isinstance(step, CollectionStep) for step in slot.route)
    ]
    indexes = range(len(candidates))
    sets = [
        subset
        for size in range(max_set_size)
        for subset in combinations(indexes, size + 1)
    ]
    set_metadata = constant_frame(
        df.sparkSession,
        (
            (n, ",".join(candidates[i].path for i in s), len(s))
            for n, s in enumerate(sets)
        ),
        set_no="int",
        field_paths="string",
        set_size="int",
    )

    # Pad smaller sets with the index of a constant appended after the candidate values.
    values_sql = array_sql(
        [*(text_sql(c.first_value_sql(), c.dtype) for c in candidates), "''"]
    )
    key_columns = [f"place{n}" for n in range(max_set_size)]
    padded = (
        (n, *s, *[len(candidates)] * (max_set_size - len(s)))
        for n, s in enumerate(sets)
    )
    sets_sql = constant_rows_sql(
        padded, set_no="int", **dict.fromkeys(key_columns, "int")
    )
    counts = (
        repartition_small_input(df.selectExpr(f"{values_sql} AS texts"))
        .selectExpr("texts", f"inline({sets_sql})")
        .selectExpr(
            "set_no", *(f"texts[{column}] AS {column}" for column in key_columns)
        )
        .dropna()
        .groupBy("set_no", *key_columns)
        .count()
        .groupBy("set_no")
        .agg(
            expr("sum(count) AS filled_members"),
            expr("count(*) AS value_groups"),
            expr("count_if(count = 1) AS unique_members"),
            expr(f"sum(if(count < {min_group_size}, count, 0)) AS rare_members"),
        )
    )
    return set_metadata.join(counts, "set_no", "left").drop("set_no").fillna(0)
