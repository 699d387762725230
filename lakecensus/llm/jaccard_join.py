"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

1. Deduplicate identical sets and prune those with too little overlap with the union of all others.
2. Partition the remaining sets into groups of similar sets.
3. Build the matrix, an inverted index from each token to the groups that contain it.
4. Look up each set's tokens in the index to bound its overlap with all members of a group at once.
5. Compare the set exactly with the members of only those groups that can reach the threshold.

The grouping affects performance only, never which links are found.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from lakecensus.llm import shingles
from lakecensus.llm.frames import (
    column,
    filter_by_keys,
    join_narrow,
    pack_columns,
    unpack_columns,
)
from lakecensus.llm.group_links import link_within_groups
from lakecensus.llm.words import SMALL_BATCH_CONF
from lakecensus.operators.components import connected_components
from lakecensus.operators.partitioning import top_n_per_group
from lakecensus.sources.shipping import ship_library
from lakecensus.sources.workspace import materialize, session_defaults

# A token is rare if it occurs in fewer sets than this, so its lookup matches only a few groups.
_FREQUENT_TOKEN_THRESHOLD = 8
# Lookups of one token are salted into buckets (lanes) of at most about this many sets.
LANE_SETS = 100_000
_TEXT_KEY = ("id", "text_hash")


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``width`` words, or the
    whole text if it is shorter, and is identified by a 64-bit hash. Returns one row per integer id:
    ``n_shingles``, ``component_id`` (the smallest id in its connected component), ``n_links``
    (number of other documents linked to it, including exact duplicates) and ``n_rows`` (number of
    input rows with that id).

    Text that is null or has no words is never linked. Rows with the same id are one document; if
    their texts differ, the one with the lowest hash is used. Rows with a null id cannot be linked
    and are each returned with a null component. Extra columns are ignored, and empty input gives an
    empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width at least 1")
    ship_library(docs.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        column(id_column).cast("bigint").alias("id"),
        xxhash64(column(text_column)).alias("text_hash"),
        column(text_column).cast("string").alias("text"),
    )
    with session_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        summaries = materialize(
            shingles.summarize_shingle_sets(texts, width), "set-summaries"
        )
        members = materialize(
            _assign_set_ids(summaries.filter("id IS NOT NULL")), "set-members"
        )
        distinct_sets = members.filter("id = set_id AND size > 0").select(
            *_TEXT_KEY, "size", "copies"
        )

        excluded_keys = summaries.select(*_TEXT_KEY).join(
            distinct_sets, list(_TEXT_KEY), "left_anti"
        )
        representative_texts = filter_by_keys(
            texts.filter("id IS NOT NULL"), excluded_keys, keep=False
        )
        candidates = materialize(
            _filter_candidate_sets(
                representative_texts, distinct_sets, width, threshold_ratio
            ),
            "linkable",
        )
        candidate_texts = filter_by_keys(
            texts, candidates.select(*_TEXT_KEY), keep=True
        )
        sets = materialize(shingles.build_shingle_sets(candidate_texts, width), "sets")

    grouped_sets = _assign_groups(sets, threshold_ratio).join(
        candidates.select("id", "shared", "copies"), "id"
    )
    grouped_sets = materialize(grouped_sets, "grouped-sets")
    candidate_groups = _find_candidate_groups(grouped_sets, threshold_ratio)
    links = materialize(
        link_within_groups(grouped_sets, candidate_groups, threshold_ratio), "links"
    )

    null_id_docs = summaries.filter("id IS NULL").selectExpr(
        "size", "1L AS copies", "1L AS n_rows"
    )
    labeled_docs = join_narrow(
        members, _label_set_components(links), ["set_id"], "left"
    )
    return labeled_docs.unionByName(null_id_docs, allowMissingColumns=True).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component_id", "set_id").alias("component_id"),
        expr("coalesce(links, 0) + copies - 1 AS n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id in each connected component.

    If several rows have that id, the one whose text was compared is kept, with ties broken by a
    hash of the other columns. Rows with no words or a null id are always kept. Columns are
    unchanged, and ``options`` are passed to ``near_duplicates``.
    """
    components = near_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    components = components.select(
        column(id_column).alias("id"), "component_id", "n_rows"
    )
    duplicates = materialize(
        components.filter("id != component_id OR n_rows > 1"), "near-duplicates"
    )
    packed = pack_columns(docs, id=column(id_column).cast("bigint"))
    deduplicated = filter_by_keys(packed, duplicates.select("id"), keep=False)
    repeated_ids = duplicates.filter("id = component_id").select("id")
    if not repeated_ids.isEmpty():
        sort_keys = xxhash64(col("row").getField(text_column)), xxhash64(to_json("row"))
        repeated_id_rows = filter_by_keys(packed, repeated_ids, keep=True)
        deduplicated = deduplicated.unionByName(
            top_n_per_group(repeated_id_rows, ["id"], sort_keys, 1, "rank").drop("rank")
        )
    return unpack_columns(deduplicated)


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap that a set of ``size`` tokens needs to link to another set."""
    return expr(
        f"(size * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _assign_set_ids(summaries: DataFrame) -> DataFrame:
    """Return one row per id with ``set_id``, the smallest of the ``copies`` ids sharing its set."""
    texts = summaries.groupBy("id").agg(
        F.min(struct("text_hash", "size", "digest")).alias("text"),
        count("*").alias("n_rows"),
    )
    texts = texts.select("id", "n_rows", "text.*")
    duplicate_sets = texts.filter("size > 0").groupBy("digest")
    duplicate_sets = duplicate_sets.agg(
        F.min("id").alias("first"), count("*").alias("copies")
    ).filter("copies > 1")
    return join_narrow(texts, duplicate_sets, ["digest"], "left").selectExpr(
        *_TEXT_KEY,
        "size",
        "n_rows",
        "coalesce(first, id) AS set_id",
        "coalesce(copies, 1) AS copies",
    )


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the distinct sets with enough tokens ``shared`` with the union of all other sets."""
    total_shingles = distinct_sets.agg(F.sum("size")).first()[0] or 0
    shared_counts = shingles.count_shared_shingles(texts, width, total_shingles).join(
        distinct_sets, "id"
    )
    return shared_counts.filter(col("shared") >= _min_overlap(threshold))


def _assign_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's ``tokens`` from rare to frequent and assign the set to a ``group``.

    Two linked sets share a token within their prefixes, the rarest ``size - min_overlap + 1``
    tokens. The group key is the smallest token about as frequent as the last prefix token. Near
    duplicates get the same key, because this excludes both their unique edits and corpus-wide
    boilerplate. ``listed`` is the number of leading tokens indexed in the token-group matrix: all
    ``rare`` tokens, and at least the whole prefix.
    """
    tokens = sets.select("id", explode("tokens").alias("token"))
    frequent_tokens = tokens.groupBy("token").agg(count("*").alias("holders"))
    frequent_tokens = frequent_tokens.filter(
        col("holders") >= _FREQUENT_TOKEN_THRESHOLD
    )
    rare_token = when(col("holders").isNull(), col("token"))
    ranked_token = when(col("holders").isNotNull(), struct("holders", "token"))
    near_pivot_sql = (
        "filter(ranked, t -> 2 * t.holders >= pivot AND t.holders <= 2 * pivot).token"
    )
    return (
        join_narrow(tokens, frequent_tokens, ["token"], "left")
        .groupBy("id")
        .agg(
            collect_set(rare_token).alias("rare"),
            sort_array(collect_set(ranked_token)).alias("ranked"),
        )
        .withColumn("size", (size("rare") + size("ranked")).cast("bigint"))
        .withColumn("prefix", (col("size") - _min_overlap(threshold) + 1).cast("int"))
        .withColumn("pivot", expr("get(ranked, prefix - size(rare) - 1).holders"))
        .selectExpr(
            "id",
            "size",
            f"array_min(if(pivot IS NULL, rare, {near_pivot_sql})) AS group",
            "greatest(prefix, size(rare)) AS listed",
            "concat(rare, ranked.token) AS tokens",
            "size(rare) AS rare",
            "ranked.holders",
        )
    )


def _find_candidate_groups(grouped_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the other groups in which each set may have a link, as ``id`` and ``group`` rows.

    A set's overlap with a group's union is at most its size minus its rare tokens missing from that
    union. Frequent tokens are assumed to be in every union, so they are indexed only from prefixes,
    where they find groups that no rare token does. For each pair of groups, the one with the higher
    key probes the other.
    """
    indexed_tokens = grouped_sets.selectExpr(
        "*", "posexplode(slice(tokens, 1, listed)) AS (place, token)"
    )
    indexed_tokens = indexed_tokens.selectExpr(
        "* EXCEPT (tokens, holders)",
        "place < rare AS is_rare",
        f"ceil(coalesce(get(holders, place - rare), 1) / {LANE_SETS}) AS lanes",
    )
    inverted_index = indexed_tokens.groupBy(
        "token", "lanes", col("group").alias("host")
    )
    inverted_index = inverted_index.agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    salted_index = inverted_index.withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    p, q = threshold.numerator, threshold.denominator
    return (
        indexed_tokens.withColumn("lane", expr("pmod(xxhash64(id), lanes)"))
        .join(salted_index, ["token", "lane"])
        .filter(
            f"host < group AND {q} * largest >= {p} * size AND {q} * size >= {p} * smallest"
        )
        .groupBy("id", "host", "size", "rare")
        .agg(count_if("is_rare").alias("rare_hits"))
        .filter(expr("size - (rare - rare_hits)") >= _min_overlap(threshold))
        .select("id", col("host").alias("group"))
    )


def _label_set_components(links: DataFrame) -> DataFrame:
    """Return each linked ``set_id`` with its ``links`` count and its component's smallest id."""
    labels = connected_components(links.selectExpr("id AS a", "linked_to AS b"))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = join_narrow(labels, component_ids, ["component"]).selectExpr(
        "node AS id", "component_id"
    )
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    return link_counts.join(labels, "id").withColumnRenamed("id", "set_id")
