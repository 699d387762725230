"""Queries that run the corpus operators, with production settings, on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from lakecensus.llm import url_filter, warc
from lakecensus.llm.chat import rotate_perspectives
from lakecensus.llm.decontamination import find_contamination
from lakecensus.llm.exact_dedup import collapse_whitespace, find_exact_duplicates
from lakecensus.llm.jaccard_join import near_duplicates
from lakecensus.llm.language_id import train_language_model
from lakecensus.llm.mixing import count_words, entropy_balance, allocate_token_budget
from lakecensus.llm.sharding import assign_shards
from lakecensus.llm.toxicity import train_toxicity_model
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.partitioning import join_lookup, add_row_numbers
from lakecensus.sources.workspace import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.7
SHARDS = 24
# Size of the length field stored with each document's text in a shard.
RECORD_OVERHEAD_BYTES = 8
# Explicit URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` deterministic folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def word_counts(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and word count (``size``)."""
    doc_sizes = docs.select("doc_id", "source", count_words(col("text")).alias("size"))
    return materialize(doc_sizes, "word-counts")


def source_targets(doc_sizes: DataFrame) -> DataFrame:
    """Allocate the token budget to sources weighted 1, 2, 3, 1, ... in name order, nulls last."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    sources = sources.withColumn("unnamed", col("source").isNull())
    ranked = add_row_numbers(sources, [], ["unnamed", "source"], "rank")
    weighted = ranked.selectExpr("source", "tokens", "(rank - 1) % 3 + 1 AS weight")
    return allocate_token_budget(materialize(weighted, "sources"))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, balancing shards by bytes and co-locating identical texts."""
    text = coalesce("text", lit(""))
    size = octet_length(text) + RECORD_OVERHEAD_BYTES
    return assign_shards(docs, SHARDS, key=xxhash64(text), size=size)


def chat_perspectives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build one masked training example per conversation and participant."""
    return rotate_perspectives(read_table(spark, corpus_dir, "conversations"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    doc_sizes = word_counts(read_table(spark, corpus_dir, "documents"))
    targets = source_targets(doc_sizes)
    mixed = entropy_balance(doc_sizes, {"source": targets}).with_copies(doc_sizes)
    join_key = struct("source").alias("named")
    targets = targets.select(join_key, "tokens", "target")
    return join_lookup(mixed.select("*", join_key), targets, ["named"]).selectExpr(
        "doc_id",
        "size",
        "tokens AS source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a hash of its text for auditing."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = materialize(find_exact_duplicates(docs), "exact-copies")
    # Only documents resolved early need a hash backfilled. Rows sharing an id resolve identically.
    join_key = struct("doc_id").alias("document")
    unhashed = (
        groups.filter("sha256 IS NULL").drop("sha256").distinct().select("*", join_key)
    )
    hashes = docs.select(
        join_key, sha2(collapse_whitespace(col("text")), 256).alias("sha256")
    )
    backfilled = join_lookup(hashes, unhashed, ["document"]).drop("document")
    groups = groups.filter("sha256 IS NOT NULL").unionByName(backfilled)
    return groups.withColumnRenamed("sha256", "text_sha256")


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return near_duplicates(read_table(spark, corpus_dir, "documents")).drop("n_rows")


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by bytes."""
    text = coalesce("text", lit(""))
    metadata = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    metadata = materialize(metadata, "document-sizes")
    sharded = assign_shards(metadata, SHARDS, key=col("text_hash"), size=col("size"))
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise matched items."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, 1)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    scored = model.score(docs.select("doc_id", "text"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each URL by the explicit rules, falling back to rules mined from the crawl."""
    listed_rules = constant_frame(
        spark, URL_RULES, host="string", path="string", verdict="string"
    )
    verdicts = url_filter.apply_listed_rules(
        read_table(spark, corpus_dir, "pages"), listed_rules
    )
    verdicts = materialize(verdicts, "listed-urls")
    mined_rules = url_filter.mine_rules(url_filter.bootstrap_labels(verdicts))
    return (
        url_filter.apply_rules(verdicts, mined_rules)
        .drop("url")
        .withColumnRenamed("id", "page_id")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = train_language_model(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
