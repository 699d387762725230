"""Filter URLs with a host and path rule list, falling back to mined association rules."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from lakecensus.llm.frames import select_as
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.partitioning import join_lookup
from lakecensus.operators.sizes import shuffle_partitions
from lakecensus.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Words that mark gambling, adult, pharmacy and advertising hosts.
SEED_WORDS = tuple(
    "ads adult bets betting casino escort pills poker porn spam xxx".split()
)
_RULE_TYPES = {
    "antecedent": "array<string>",
    "support": "double",
    "confidence": "double",
}
_PAGE_KEY = ("id", "url")
_COUNTS = ("urls", "blocked")


def url_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Return the path, from the end of the host to ``?`` or ``#``; empty if there is no ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL, prefixed by component: ``host:shop``, ``path:en``."""

    def tokenize(component: str, group: int) -> Column:
        words = regexp_extract_all(lower(_url_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def apply_listed_rules(
    pages: DataFrame,
    listed_rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's ``id``, ``url``, ``host`` and ``path`` with the matching ``rule`` and ``verdict``.

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` columns and may be of any size. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    takes precedence, then the longer host, then ``block``. Rule and verdict are null if none matches.

    A null or malformed URL has an empty host and path. Rows are deduplicated by id and URL,
    including null ids. Extra columns are ignored, and empty input gives an empty result.
    """
    listed_rules = listed_rules.select(
        translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = listed_rules.agg(F.max(size(split("domain", "[.]")))).first()[0] or 1
    domain_suffixes_sql = f"""
        transform(sequence(1, least(size(labels), {max_depth})),
                  n -> array_join(slice(labels, -n, n), '.'))"""
    best_match_sql = """
        max(if(startswith(path, prefix),
               struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule),
               NULL))"""
    url = col("url")
    return (
        select_as(pages, id=id_column, url=url_column)
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("labels", split("host", "[.]"))
        .select(
            *_PAGE_KEY,
            "host",
            "path",
            explode_outer(expr(domain_suffixes_sql)).alias("domain"),
        )
        .transform(join_lookup, listed_rules, ["domain"], "left")
        .groupBy(*_PAGE_KEY, "host", "path")
        .agg(expr(best_match_sql).alias("best"))
        .select(*_PAGE_KEY, "host", "path", "best.rule", "best.verdict")
    )


def bootstrap_labels(
    verdicts: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Derive weak labels for an unlabelled crawl from the output of ``apply_listed_rules``.

    A URL is ``blocked`` if a listed rule blocks it, or if none matches and its host contains a seed word.
    """
    seed_tokens = lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    has_seed_word = arrays_overlap(url_tokens(col("url")), seed_tokens)
    return verdicts.select(
        "url", coalesce(col("verdict") == BLOCK, has_seed_word).alias("blocked")
    )


def mine_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.95,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules of the form "tokens => blocked" from rows of ``url`` and ``blocked``.

    The blocked URLs containing all of a rule's tokens must number at least ``min_count`` and make up
    at least ``min_support`` of all labelled URLs. Every such rule that meets ``min_confidence`` and
    is not implied by a shorter one is returned, regardless of URL length. Each ``antecedent`` starts
    with its rarest token. Null labels are ignored.

    A token that meets ``min_confidence`` alone becomes a rule; only the remaining (weak) tokens are
    combined. FP-growth enumerates all 2**n subsets of n tokens, so it is used only if no blocked URL
    has more than ``basket_tokens`` weak tokens. Otherwise itemsets are mined level-wise. Both
    algorithms produce the same rules.
    """
    spark = labelled.sparkSession
    tokens = sort_array(url_tokens(col("url"))).alias("tokens")
    baskets = labelled.filter("blocked IS NOT NULL").groupBy(tokens)
    baskets = baskets.agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked")
    )
    baskets = materialize(baskets, "url-baskets")
    n_urls, n_blocked = baskets.agg(*_count_aggregates()).first()
    min_blocked = max(min_count, min_support * (n_urls or 0), 1)

    frequent_tokens = (
        baskets.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(*_count_aggregates())
    )
    frequent_tokens = materialize(
        frequent_tokens.filter(col("blocked") >= min_blocked), "url-tokens"
    )
    if frequent_tokens.isEmpty():
        return constant_frame(spark, [], **_RULE_TYPES)

    confidence = col("blocked") / col("urls")
    confident = confidence >= min_confidence
    rules = _singleton_itemsets(frequent_tokens.filter(confident))
    # A token that occurs in every allowed URL cannot raise the confidence of any itemset.
    weak = frequent_tokens.filter(
        ~confident & (col("urls") - col("blocked") < n_urls - n_blocked)
    )
    baskets = materialize(_project_baskets(baskets, weak), "url-weak-baskets")
    max_basket_size = (
        baskets.filter("blocked > 0").agg(F.max(size("tokens"))).first()[0]
    )
    if max_basket_size > 1:
        mine_itemsets = (
            _mine_with_fp_growth
            if max_basket_size <= basket_tokens
            else _mine_levelwise
        )
        rules = rules.unionByName(mine_itemsets(baskets, weak, min_blocked, confident))
    support = (col("blocked") / n_urls).alias("support")
    rules = rules.select("antecedent", support, confidence.alias("confidence"))
    return materialize(rules, "url-rules")


def apply_rules(verdicts: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill null verdicts from ``apply_listed_rules``: ``block`` if a mined rule matches, else ``allow``.

    ``mined_rule`` and ``confidence`` identify the matching rule with the highest confidence.
    """
    page_columns = [*_PAGE_KEY, "host", "path", "rule", "verdict"]
    unmatched_url_tokens = when(col("verdict").isNull(), url_tokens(col("url")))
    best_match = F.max(when(col("fits"), struct("confidence", "support", "antecedent")))
    mined_verdict = when(col("best").isNull(), ALLOW).otherwise(BLOCK)
    return (
        _match_rules(verdicts.withColumn("tokens", unmatched_url_tokens), rules)
        .groupBy(*page_columns)
        .agg(best_match.alias("best"))
        .withColumn("verdict", coalesce("verdict", mined_verdict))
        .select(
            *page_columns,
            array_join("best.antecedent", " ").alias("mined_rule"),
            "best.confidence",
        )
    )


def _count_aggregates() -> tuple[Column, Column]:
    return F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")


def _singleton_itemsets(tokens: DataFrame) -> DataFrame:
    return tokens.selectExpr("array(token) AS antecedent", *_COUNTS)


def _project_baskets(baskets: DataFrame, weak: DataFrame) -> DataFrame:
    """Restrict baskets to their ``weak`` tokens, rarest first, and merge identical baskets."""
    ranks = weak.selectExpr("token", "struct(urls, token) AS rank")
    basket_items = baskets.withColumn("token", explode_outer("tokens"))
    basket_items = join_lookup(basket_items, ranks, ["token"], "left").groupBy(
        "tokens", *_COUNTS
    )
    projected = basket_items.agg(
        sort_array(collect_list("rank"))["token"].alias("kept")
    )
    return projected.groupBy(col("kept").alias("tokens")).agg(*_count_aggregates())


def _mine_with_fp_growth(
    baskets: DataFrame, weak: DataFrame, needed: float, confident: Column
) -> DataFrame:
    """Mine all frequent itemsets and return the minimal confident ones with their counts."""
    # Subtract 0.5 so that rounding cannot drop an itemset with exactly the minimum count.
    support = (needed - 0.5) / baskets.agg(F.sum("blocked")).first()[0]
    fp_growth = FPGrowth(minSupport=support, numPartitions=shuffle_partitions(baskets))
    itemsets = fp_growth.fit(_transactions(baskets)).freqItemsets
    candidates = materialize(_sort_items_by_frequency(itemsets, weak), "url-itemsets")
    counts = (
        _match_rules(baskets, candidates)
        .filter("fits")
        .groupBy("antecedent")
        .agg(*_count_aggregates())
    )
    rules = counts.filter((col("blocked") >= needed) & confident)
    return _drop_redundant_rules(materialize(rules, "url-rules"))


def _mine_levelwise(
    baskets: DataFrame, weak: DataFrame, needed: float, confident: Column
) -> DataFrame:
    """Return the minimal confident itemsets with their counts, using one pass per itemset size.

    An itemset is extended while it is frequent, is below the confidence threshold, and each of its
    tokens excludes an allowed URL that the other tokens match. Removing a token that excludes none
    leaves any superset at least as frequent and as confident, so pruning misses no minimal rule.
    """
    prefixes = _extend_antecedents(
        baskets.selectExpr("array() AS antecedent", "tokens", *_COUNTS)
    )
    frontier = _singleton_itemsets(weak)
    rules = frontier.limit(0)
    while not frontier.isEmpty():
        prefixes = _extend_antecedents(
            join_lookup(prefixes, frontier.drop(*_COUNTS), ["antecedent"], "left_semi")
        )
        counts = (
            prefixes.groupBy("antecedent")
            .agg(*_count_aggregates())
            .filter(col("blocked") >= needed)
        )
        subsets_sql = (
            "explode(transform(antecedent, token -> array_remove(antecedent, token)))"
        )
        previous_level = frontier.selectExpr(
            "antecedent AS subset", "urls - blocked AS let_in"
        )
        level = (
            counts.withColumn("subset", expr(subsets_sql))
            .join(previous_level, "subset")
            .filter("urls - blocked < let_in")
            .groupBy("antecedent", *_COUNTS)
            .count()
            .filter("count = size(antecedent)")
        )
        level = materialize(level.drop("count"), "url-itemsets")
        rules = rules.unionByName(level.filter(confident))
        frontier = level.filter(~confident)
    return rules


def _extend_antecedents(prefixes: DataFrame) -> DataFrame:
    """Emit one row per token, appending it to ``antecedent`` and keeping the ``tokens`` after it."""
    return prefixes.selectExpr("*", "posexplode(tokens) AS (place, token)").selectExpr(
        "concat(antecedent, array(token)) AS antecedent",
        "slice(tokens, place + 2, size(tokens)) AS tokens",
        *_COUNTS,
    )


def _transactions(baskets: DataFrame) -> DataFrame:
    """Return one row of ``items`` per blocked URL."""
    blocked_baskets = baskets.filter("blocked > 0").selectExpr(
        "tokens AS items", "blocked"
    )
    # FP-growth does not support weights. Expand high-count baskets in batches across tasks to avoid skew.
    batches = blocked_baskets.selectExpr(
        "*", "explode(sequence(1, blocked, 10000)) AS first"
    )
    batches = batches.repartition(shuffle_partitions(baskets))
    return batches.selectExpr(
        "items", "explode(sequence(first, least(first + 9999, blocked)))"
    )


def _sort_items_by_frequency(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    exploded = itemsets.select("items", explode("items").alias("token")).join(
        token_counts, "token"
    )
    sorted_tokens = sort_array(collect_list(struct("urls", "token")))["token"]
    return (
        exploded.groupBy("items").agg(sorted_tokens.alias("antecedent")).drop("items")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join ``tokens`` to rules keyed by their rarest token, and flag full matches in ``fits``."""
    rule_index = rules.withColumn("token", col("antecedent")[0])
    candidates = join_lookup(
        df.withColumn("token", explode_outer("tokens")), rule_index, ["token"], "left"
    )
    return candidates.withColumn(
        "fits", size(array_except("antecedent", "tokens")) == 0
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    candidates = _match_rules(rules.selectExpr("antecedent AS tokens"), rules)
    redundant = candidates.filter("fits AND size(antecedent) < size(tokens)")
    return rules.join(
        redundant.selectExpr("tokens AS antecedent"), "antecedent", "left_anti"
    )
