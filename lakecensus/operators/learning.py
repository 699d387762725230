"""Classify field paths as personal data using a model trained on data steward reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from lakecensus.functions import paths
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.types import is_container
from lakecensus.operators.catalog import latest_records
from lakecensus.sources.workspace import materialize

# Classification threshold for personal data, and the score returned by an untrained model.
UNDECIDED = 0.5

_NUM_FEATURES = 1 << 16
_REGULARIZATION = 1e-3
_ITERATIONS = 15


class PathModel:
    """Logistic regression on the hashed words and character n-grams of a path."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self._pipeline = pipeline

    @classmethod
    def train(cls, reviews: DataFrame) -> PathModel:
        """Train on labelled reviews. Unless both classes are present, every score is ``UNDECIDED``.

        Reviews are aggregated to one weighted row per path and label, so the cost of each
        optimizer iteration scales with the number of distinct paths rather than reviews.
        """
        examples = materialize(
            reviews.filter("is_personal IS NOT NULL")
            .groupBy("field_path", col("is_personal").cast("double").alias("label"))
            .agg(count("*").alias("weight")),
            "training-paths",
        )
        if not examples.selectExpr("min(label) < max(label)").first()[0]:
            return cls(PipelineModel([]))
        hasher = HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_REGULARIZATION,
            maxIter=_ITERATIONS,
            standardization=False,
        )
        return cls(
            PipelineModel(
                [hasher, regression.fit(hasher.transform(_add_features(examples)))]
            )
        )

    @classmethod
    def load(cls, path: str) -> PathModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self._pipeline.write().overwrite().save(path)

    def score(self, fields: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``field_path`` holds personal data."""
        if not self._pipeline.stages:
            return fields.withColumn("score", lit(UNDECIDED))
        predictions = self._pipeline.transform(_add_features(fields))
        # Round because the last digits depend on the order in which tasks summed their gradients.
        score = F.round(vector_to_array(col("probability"))[1], 6)
        return predictions.select(*fields.columns, score.alias("score"))


def _add_features(fields: DataFrame) -> DataFrame:
    """Add ``clues``. The pairs with the holder tell ``.phone.number`` from ``.flight.number``."""
    tokens_sql = """
        concat(
            array('term ' || term, 'last ' || coalesce(try_element_at(leaf, -1), '')),
            transform(leaf, word -> 'word ' || word),
            transform(leaf, (word, i) -> concat_ws(' ', 'run', get(leaf, i - 1), word)),
            transform(holder, word -> 'holder ' || word),
            flatten(transform(holder, outer -> transform(leaf, word -> outer || '.' || word))),
            transform(sequence(1, greatest(length(term) - 3, 1)), i -> substr(term, i, 4)))"""
    path_parts = {
        "term": paths.term("field_path"),
        "leaf": paths.words(paths.attribute("field_path")),
        "holder": paths.words(paths.holder("field_path")),
    }
    return fields.withColumns(path_parts).select(
        *fields.columns, expr(tokens_sql).alias("clues")
    )


def build_review_queue(
    catalog: DataFrame,
    reviews: DataFrame,
    model: PathModel,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Score current leaf paths, marking unreviewed ones flagged only by the model as ``queued``."""
    leaf_paths = (
        latest_records(catalog)
        .filter(~is_container())
        .groupBy("field_path")
        .agg(count_distinct("dataset_id").alias("datasets"))
    )
    reviewed = reviews.filter("is_personal IS NOT NULL").selectExpr(
        "field_path", "true AS reviewed"
    )
    return (
        leaf_paths.join(reviewed.distinct(), "field_path", "left")
        .fillna(False, ["reviewed"])
        .withColumn("rule_hit", keywords.is_personal())
        .transform(model.score)
        .withColumn(
            "queued", expr(f"score >= {UNDECIDED} AND NOT reviewed AND NOT rule_hit")
        )
    )
