"""Keyword-based PII classification of the stored catalog, with evidence and error analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.operators import rules
from lakecensus.operators.catalog import unassessed_fields, unflagged_contact_samples
from lakecensus.plans.tables import read_catalog, read_register, read_table


def pii_classify(
    spark: SparkSession, lake_dir: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Classify every catalog record. Use ``Keywords.parse`` to build custom lists from text."""
    records = read_catalog(spark, lake_dir).select(
        "record_id", "field_path", "data_type"
    )
    return rules.classify(records.distinct(), keywords).drop("field_path", "data_type")


def pii_rule_evidence(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report which of the two rules matched each assessed path, and on which keywords."""
    return rules.explain_flags(read_catalog(spark, lake_dir))


def keyword_lists(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the catalog paths matching each proposed keyword to find unused or misspelled ones."""
    keyword_sets = read_table(spark, lake_dir, "keyword_sets")
    return rules.keyword_coverage(read_catalog(spark, lake_dir), keyword_sets)


def catalog_reclassify(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find the flags that each proposed keyword set would change, without rescanning data."""
    keyword_sets = read_table(spark, lake_dir, "keyword_sets")
    return rules.flag_changes(read_catalog(spark, lake_dir), keyword_sets)


def keyword_impact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the fields each keyword matches and the flags that would be lost without it."""
    return rules.keyword_contributions(read_catalog(spark, lake_dir))


def midword_flag_suspects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find likely false positives caused by mid-word matches, such as "con" in "economy"."""
    return rules.midword_flags(read_catalog(spark, lake_dir))


def near_miss_attributes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find unflagged attributes that partially match a rule, such as ``contact.mobile``."""
    return rules.near_misses(read_catalog(spark, lake_dir))


def unassessed_personal_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find fields left unflagged only because of their type, such as a ``DateType`` birth date."""
    return unassessed_fields(
        read_catalog(spark, lake_dir), read_register(spark, lake_dir)
    )


def unflagged_sample_leaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find unflagged paths whose stored samples contain contact details that masking would miss."""
    return unflagged_contact_samples(read_catalog(spark, lake_dir))
