"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the schema of ``docs``, including extra columns, and return an
empty result for empty input. See each operator's docstring for null, tie and duplicate handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.llm import queries
from lakecensus.llm.decontamination import drop_contaminated
from lakecensus.llm.jaccard_join import drop_near_duplicates
from lakecensus.llm.mixing import entropy_balance
from lakecensus.llm.toxicity import train_toxicity_model
from lakecensus.sources.workspace import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on corpus labels. Null text is scored as empty."""
    train_docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(train_docs, labels).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so every source, including null, meets its word share."""
    word_counts = queries.word_counts(docs)
    return entropy_balance(
        word_counts, {"source": queries.source_targets(word_counts)}
    ).repeat(docs)


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each row, duplicates included. Null text counts as empty."""
    return queries.shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_folder(spark, name)
        with scratch_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.mode("append").parquet(path)
        docs = spark.read.schema(output_df.schema).parquet(path)
    return docs
