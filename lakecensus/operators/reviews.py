"""Overriding, evaluating and improving the keyword rule with data steward verdicts.

A *reviews* DataFrame has ``review_id``, ``dataset_id``, ``field_path``, ``reviewed_at`` and
``is_personal``, which is null while undecided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from lakecensus.functions import paths
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import array_sql, literal
from lakecensus.functions.types import is_container
from lakecensus.operators.catalog import FIELD_KEY, current_fields, latest_records
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.workspace import materialize

_MIN_WORD_LENGTH = 3


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` per ``dataset_id`` and ``field_path``."""
    return (
        reviews.filter("is_personal IS NOT NULL")
        .groupBy("dataset_id", "field_path")
        .agg(max_by("is_personal", struct("reviewed_at", "review_id")).alias("verdict"))
    )


def apply_verdicts(
    catalog: DataFrame, reviews: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Resolve each current field's flag from its steward verdict, falling back to the rule."""
    return (
        current_fields(catalog)
        .join(latest_verdicts(reviews), ["dataset_id", "field_path"], "left")
        .select(
            *FIELD_KEY,
            keywords.field_flag().alias("rule_flag"),
            when(~is_container(), col("verdict")).alias("verdict"),
        )
        .selectExpr(
            *FIELD_KEY,
            "rule_flag",
            "CASE WHEN verdict THEN 'Y' WHEN NOT verdict THEN 'N' ELSE rule_flag END AS final_flag",
            "if(verdict IS NULL, 'rule', 'review') AS decided_by",
        )
    )


def inherit_verdicts(
    catalog: DataFrame, reviews: DataFrame, families: DataFrame
) -> DataFrame:
    """Suggest flags for unreviewed current leaves from verdicts on the same path in their family.

    ``families`` maps ``dataset_id`` to ``family_id``. Path matching ignores case and a leading
    dot. ``suggested_flag`` is decided by majority vote, and a tie counts as personal.
    """
    families = families.select("dataset_id", "family_id")
    verdicts = latest_verdicts(reviews)

    def add_join_keys(fields: DataFrame) -> DataFrame:
        joined = join_lookup(fields, families, ["dataset_id"])
        return joined.withColumn("loose_path", paths.normalize_path("field_path"))

    votes = (
        add_join_keys(verdicts)
        .groupBy("family_id", "loose_path")
        .agg(
            expr("count_if(verdict) AS personal_verdicts"),
            expr("count_if(NOT verdict) AS harmless_verdicts"),
        )
    )
    unreviewed = (
        latest_records(catalog)
        .filter(~is_container())
        .select("dataset_id", "field_path")
        .distinct()
        .join(verdicts, ["dataset_id", "field_path"], "left_anti")
    )
    return join_lookup(
        add_join_keys(unreviewed), votes, ["family_id", "loose_path"]
    ).selectExpr(
        "dataset_id",
        "field_path",
        "family_id",
        "personal_verdicts",
        "harmless_verdicts",
        "if(personal_verdicts >= harmless_verdicts, 'Y', 'N') AS suggested_flag",
    )


def evaluate_rule(
    reviews: DataFrame, register: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Score the rule against verdicts: confusion matrix, precision and recall per source system."""
    outcomes = {
        "true_pos": "personal AND verdict",
        "false_pos": "personal AND NOT verdict",
        "false_neg": "NOT personal AND verdict",
        "true_neg": "NOT personal AND NOT verdict",
    }
    # Pre-aggregate per dataset so the join with the register has one row per key.
    return (
        latest_verdicts(reviews)
        .withColumn("personal", keywords.is_personal())
        .groupBy("dataset_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in outcomes.items()
            )
        )
        .join(register, "dataset_id", "left")
        .groupBy("source_system")
        .agg(*(F.sum(name).alias(name) for name in outcomes))
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
            "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
        )
    )


def suggest_keywords(
    reviews: DataFrame, limit: int, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Suggest up to ``limit`` keywords that cover the rule's false negatives, best first.

    Uses greedy set cover: each iteration selects the word that maximizes ``caught`` minus
    ``false_alarms`` among the fields not yet covered. An iteration runs one aggregation over the
    distinct word sets and collects only the top row to the driver.
    """
    words = array_sort(array_distinct(paths.words("field_path", _MIN_WORD_LENGTH)))
    candidates = materialize(
        latest_verdicts(reviews)
        .filter(~keywords.is_personal())
        .groupBy(words.alias("words"))
        .agg(
            expr("count_if(verdict) AS personal"),
            expr("count_if(NOT verdict) AS harmless"),
        ),
        "word-sets",
    ).withColumn("word", explode("words"))
    counts = F.sum("personal").alias("caught"), F.sum("harmless").alias("false_alarms")
    sort_keys = expr("false_alarms - caught"), col("word")

    selected = []
    while len(selected) < limit:
        selected_sql = array_sql(map(literal, ["", *(row.word for row in selected)]))
        uncovered = candidates.filter(f"NOT arrays_overlap(words, {selected_sql})")
        best = uncovered.groupBy("word").agg(*counts).orderBy(*sort_keys).first()
        if best is None or best.caught <= best.false_alarms:
            break
        selected.append(best)
    return constant_frame(
        reviews.sparkSession,
        ((rank, *row) for rank, row in enumerate(selected, start=1)),
        pick_no="int",
        word="string",
        caught="bigint",
        false_alarms="bigint",
    )
