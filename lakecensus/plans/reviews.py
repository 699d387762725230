"""Plans that use data steward reviews to override flags, tune the rule and train a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakecensus.operators.learning import UNDECIDED, PathModel, build_review_queue
from lakecensus.operators.reviews import apply_verdicts, evaluate_rule, suggest_keywords
from lakecensus.plans.tables import read_catalog, read_register, read_reviews
from lakecensus.sources.workspace import materialize, output_folder

SUGGESTED_KEYWORDS = 20
HELD_OUT_FROM = "2025-04-01"


def reviewed_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the authoritative inventory, with steward verdicts overriding rule-based flags."""
    return apply_verdicts(read_catalog(spark, lake_dir), read_reviews(spark, lake_dir))


def rule_accuracy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Evaluate the keyword rule against steward verdicts for each source system."""
    return evaluate_rule(read_reviews(spark, lake_dir), read_register(spark, lake_dir))


def keyword_greedy_cover(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Suggest up to 20 keywords by greedy set cover of the rule's false negatives."""
    suggestions = suggest_keywords(read_reviews(spark, lake_dir), SUGGESTED_KEYWORDS)
    return suggestions.withColumnRenamed("pick_no", "round_no")


def learned_field_classifier(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on reviews before ``HELD_OUT_FROM``, save the model, and score the holdout set."""
    reviews = read_reviews(spark, lake_dir)
    is_holdout = expr(f"reviewed_at >= TIMESTAMP_NTZ '{HELD_OUT_FROM}'")
    path = f"{output_dir or output_folder(spark, 'path-model')}/model"
    PathModel.train(reviews.filter(~is_holdout)).save(path)
    holdout = reviews.filter(is_holdout).select(
        "review_id", "field_path", "is_personal"
    )
    return (
        PathModel.load(path)
        .score(holdout)
        .withColumn("predicted", col("score") >= UNDECIDED)
    )


def learned_review_queue(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every current path and write those flagged only by the model to a review queue."""
    catalog = read_catalog(spark, lake_dir)
    reviews = read_reviews(spark, lake_dir)
    scored = materialize(
        build_review_queue(catalog, reviews, PathModel.train(reviews)), "scored-paths"
    )
    queue = scored.filter("queued").select("field_path", "score", "datasets")
    queue.write.mode("overwrite").parquet(
        f"{output_dir or output_folder(spark, 'review')}/queue"
    )
    return scored
