"""Plans that find near-duplicate datasets and synonymous attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.operators.catalog import path_sets
from lakecensus.operators.concepts import cluster_attributes
from lakecensus.operators.reviews import inherit_verdicts
from lakecensus.operators.set_index import SetIndex
from lakecensus.operators.similarity import cluster_families, find_similar_pairs
from lakecensus.plans.tables import read_catalog, read_reviews

COPY_SIMILARITY = 0.6
FAMILY_SIMILARITY = 0.8


def approx_similar_datasets(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find likely dataset copies (path Jaccard similarity >= 0.6) that need the same protection."""
    index = SetIndex(path_sets(read_catalog(spark, lake_dir)), COPY_SIMILARITY)
    return find_similar_pairs(index).toDF("dataset_a", "dataset_b", "similarity")


def dataset_families(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster datasets transitively by schema similarity, so that one review covers a family."""
    index = SetIndex(path_sets(read_catalog(spark, lake_dir)), FAMILY_SIMILARITY)
    return cluster_families(index).withColumnsRenamed(
        {"set_id": "dataset_id", "size": "paths"}
    )


def family_verdicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Suggest flags for unreviewed fields from the review verdicts on near-duplicate datasets."""
    catalog = read_catalog(spark, lake_dir)
    reviews = read_reviews(spark, lake_dir)
    return inherit_verdicts(catalog, reviews, dataset_families(spark, lake_dir))


def attribute_concept_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster attribute names that are likely synonyms, such as surname and last name."""
    return cluster_attributes(read_catalog(spark, lake_dir))
