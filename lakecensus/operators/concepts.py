"""Cluster attribute names into *concepts*: groups of likely synonyms.

Clustering uses three signals and avoids pairwise comparison of names:

* Spelling. A name is reduced to its *stem*, the longest suffix that also occurs in the lake as a
  full name, ignoring word order: ``oldBirthDate2`` and ``DATE_OF_BIRTH`` both become "birth date".
* Context. The last word of the parent field (``holder``) can disambiguate a name, so
  ``.phone.number`` becomes "phone number" and ``.flight.number`` becomes "flight number".
* Samples. A stem's samples may share proper nouns or unusual formats with a more frequent stem.

Value overlap alone is weak evidence: passport and device numbers can look the same. Stems with
shared values are therefore merged only if a second signal agrees: they share multiple formats or an
exclusive one ("msisdn" and "phone number"), one's last word contains the other's ("surname" and
"last name"), or the stem is a foreign (non-ASCII) word. If several names differ only in the
qualifier before the same last word, such as first, middle and nick name, the qualifier is
significant and none are merged. Acronyms such as "dob" are merged with the name they abbreviate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from lakecensus.functions import paths
from lakecensus.operators.components import connected_components
from lakecensus.operators.dictionary import named_leaves
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.workspace import materialize

# Words that only connect or pluralize the other words in a name.
_STOP_WORDS = ("of", "the", "list", "array")
# Minimum share of informative samples to match a stem by value; a lower share implies mixed usage.
_MIN_INFORMATIVE_SHARE = 0.6
# Minimum count and share of a stem's shared samples that must vote for a candidate match.
_MIN_VOTES = 2
_MIN_VOTE_SHARE = 0.15
# A word that ends at least this many established names, such as "number", is ambiguous on its own.
_AMBIGUOUS_SUFFIX_THRESHOLD = 4

_TERM_CONTEXT_KEY = ["term", "name", "holder"]


def cluster_attributes(catalog: DataFrame) -> DataFrame:
    """Cluster attributes into concepts, returning one row per ``term`` and ``context``.

    ``context`` is the parent's last word if it was needed to disambiguate the term. ``stem`` is the
    resolved name, ``concept`` the most frequent stem in its cluster, ``concept_stems`` the number
    of stems in that cluster, and ``sightings`` the count of distinct field and sample pairs.
    ``shares_values_with`` is the best match by sample values, merged or not, for data stewards.
    """
    counts = materialize(_count_term_occurrences(catalog), "attribute-sightings")
    resolved = materialize(_resolve_stems(counts), "attribute-readings")
    stems = resolved.groupBy("stem").agg(
        F.sum("sightings").alias("uses"),
        expr("min_by(reading, struct(-sightings, reading)) AS label"),
        bool_and("is_vague").alias("is_vague"),
    )

    # Stems inferred from context are uncertain, so exclude those samples from matching.
    samples = join_lookup(
        counts, resolved.filter("context = ''").drop("sightings"), _TERM_CONTEXT_KEY
    )
    value_matches = materialize(
        _match_by_shared_values(samples, stems), "attribute-likenesses"
    )
    edges = _filter_corroborated_pairs(value_matches).union(
        _match_acronyms(samples, stems)
    )
    components = connected_components(
        edges.selectExpr("xxhash64(stem) a", "xxhash64(owner) b")
    )
    clustered = (
        stems.withColumn("node", xxhash64("stem"))
        .join(components, "node", "left")
        .join(value_matches.select("stem", "owner_label"), "stem", "left")
        .selectExpr(
            "stem",
            "label",
            "uses",
            "owner_label",
            "coalesce(component, node) component",
        )
    )
    concepts = clustered.groupBy("component").agg(
        expr("min_by(label, struct(-uses, label)) AS concept"),
        count("*").alias("concept_stems"),
    )
    terms = resolved.groupBy("term", "context").agg(
        expr("min_by(stem, struct(-sightings, stem)) AS stem"),
        F.sum("sightings").alias("sightings"),
    )
    return join_lookup(
        terms, join_lookup(clustered, concepts, ["component"]), ["stem"]
    ).selectExpr(
        "term",
        "context",
        "label AS stem",
        "concept",
        "concept_stems",
        "sightings",
        "owner_label AS shares_values_with",
    )


def _count_term_occurrences(catalog: DataFrame) -> DataFrame:
    """Count occurrences by ``term``, tokenized ``name``, parent's last word and sample signature."""
    all_words = paths.words(paths.attribute("field_path"))
    initials = transform(all_words, lambda word: word.substr(1, 1))
    return (
        named_leaves(catalog)
        .filter(~col("term").rlike(paths.IDENTIFIER_DIGITS))
        .select("dataset_id", "field_path", "term", "sample_data")
        .distinct()
        .groupBy(
            "field_path",
            "term",
            _sample_signature(trim("sample_data")).alias("signature"),
        )
        .count()
        .withColumn("name", concat_ws(" ", _words(paths.attribute("field_path"))))
        .withColumn(
            "holder", try_element_at(_words(paths.holder("field_path")), lit(-1))
        )
        .groupBy(
            "term",
            expr("if(name = '', term, name) AS name"),
            expr("coalesce(holder, '') AS holder"),
            array_join(initials, "").alias("initials"),
            "signature",
        )
        .agg(F.sum("count").alias("sightings"))
    )


def _words(segment: Column) -> Column:
    """Tokenize a name in any script into distinct lowercase words, excluding stop words.

    Uppercasing first makes the German sharp s match "SS".
    """
    spaced = regexp_replace(segment, r"(?<=\p{Ll})(?=[\p{Lu}\p{Lo}])", " ")
    words = regexp_extract_all(lower(upper(spaced)), lit(r"\p{L}+"), 0)
    return array_except(words, lit(list(_STOP_WORDS)))


def _sample_signature(sample: Column) -> Column:
    """Return the sample itself for a proper noun, or its format pattern for a structured value.

    Short numbers, dates, flags, codes and prose return null, as they look the same across
    unrelated fields.
    """
    is_proper_noun = sample.rlike(r"^\p{Lu}'?\p{Ll}[\p{L}' -]*$")
    is_structured = sample.rlike(
        r"^[+][0-9 -]+$|^[0-9]{9,}$|^(?=\S*$)(?=.*\p{L}).*[0-9@]"
    )
    format_pattern = regexp_replace(
        regexp_replace(sample, r"\p{L}+", "a"), "[0-9]", "9"
    )
    return when(is_proper_noun, sample).when(is_structured, format_pattern)


def _explode_suffixes(column: str) -> Column:
    """Explode ``column`` into one row per word-level suffix."""
    lengths = f"sequence(1, size(split({column}, ' ')))"
    return expr(
        f"explode(transform({lengths}, n -> substring_index({column}, ' ', -n)))"
    )


def _resolve_stems(term_counts: DataFrame) -> DataFrame:
    """Resolve the ``stem`` and ``context`` for each ``(term, name, holder)`` key."""
    # A name is established if it occurs both on its own and as a suffix of another name.
    established_names = (
        term_counts.select("name")
        .distinct()
        .withColumn("ending", _explode_suffixes("name"))
        .groupBy("ending")
        .agg(expr("count(*) > 1 AND bool_or(ending = name) AS is_established"))
        .filter("is_established")
        .selectExpr("ending AS name")
    )
    is_vague = (
        f"NOT contains(ending, ' ') AND count(*) >= {_AMBIGUOUS_SUFFIX_THRESHOLD}"
    )
    suffix_flags = (
        established_names.withColumn("ending", _explode_suffixes("name"))
        .groupBy("ending")
        .agg(
            expr(f"bool_or(ending = name) AND NOT ({is_vague}) usable"),
            expr(f"{is_vague} vague"),
        )
    )
    suffixes = (
        term_counts.groupBy(*_TERM_CONTEXT_KEY)
        .agg(F.sum("sightings").alias("sightings"))
        .withColumn("phrase", expr("trim(holder || ' ' || name)"))
        .withColumn("ending", _explode_suffixes("phrase"))
    )
    return (
        join_lookup(suffixes, suffix_flags, ["ending"], "left")
        .groupBy(*_TERM_CONTEXT_KEY, "sightings")
        .agg(
            expr(
                "coalesce(max_by(ending, if(usable, length(ending), NULL)), name) AS reading"
            ),
            expr("(bool_or(vague) AND NOT bool_or(usable)) IS TRUE AS is_vague"),
        )
        .selectExpr(
            *_TERM_CONTEXT_KEY,
            "sightings",
            "reading",
            "is_vague",
            "array_join(sort_array(split(reading, ' ')), ' ') AS stem",
            "if(length(reading) > length(name), holder, '') AS context",
        )
    )


def _filter_corroborated_pairs(value_matches: DataFrame) -> DataFrame:
    """Keep the ``(stem, owner)`` pairs supported by a second signal besides value overlap."""
    word, owner_word = (
        f"substring_index({name}, ' ', -1)" for name in ("label", "owner_label")
    )
    pairs = value_matches.filter("NOT is_vague").selectExpr(
        "*",
        f"least(length({word}), length({owner_word})) > 2"
        f" AND (contains({word}, {owner_word}) OR contains({owner_word}, {word})) AS akin",
        f"contains(label, ' ') AND {word} = {owner_word} AS qualified",
        "octet_length(label) > length(label) AS foreign",
    )
    qualified_counts = pairs.groupBy("owner").agg(count_if("qualified").alias("rivals"))
    is_match = "formats > 1 OR foreign OR (akin AND NOT (qualified AND rivals > 1))"
    return (
        join_lookup(pairs, qualified_counts, ["owner"])
        .filter(is_match)
        .select("stem", "owner")
    )


def _match_acronyms(samples: DataFrame, stems: DataFrame) -> DataFrame:
    """Match each ``stem`` that is the acronym of exactly one ``owner`` with three or more words."""
    return (
        samples.filter("length(initials) > 2 AND reading = name AND NOT is_vague")
        .groupBy("initials")
        .agg(F.min("stem").alias("owner"), F.max("stem").alias("last"))
        .filter("owner = last")
        .selectExpr("initials AS stem", "owner")
        .join(stems, "stem", "left_semi")
    )


def _match_by_shared_values(samples: DataFrame, stems: DataFrame) -> DataFrame:
    """Match each stem to the ``owner`` that gets the most votes from its shared samples.

    Each signature votes for its owner, the most frequent stem with that signature. A signature
    shared by thousands of stems therefore produces one row per stem rather than one per pair.
    """
    votes = (
        samples.filter("signature IS NOT NULL")
        .groupBy("stem", "signature")
        .agg(F.sum("sightings").alias("votes"))
    )
    informative_stems = (
        votes.groupBy("stem")
        .agg(F.sum("votes").alias("telling"))
        .join(stems, "stem")
        .filter(f"telling >= {_MIN_INFORMATIVE_SHARE} * uses")
    )
    votes = materialize(
        join_lookup(votes, informative_stems, ["stem"]), "attribute-signatures"
    )
    signature_owners = (
        votes.groupBy("signature")
        .agg(
            expr("min_by(stem, struct(-uses, stem)) AS owner"),
            expr("min_by(label, struct(-uses, stem)) AS owner_label"),
            count("*").alias("stems"),
        )
        .filter("stems > 1")
    )
    candidate = struct("votes", "owner", "owner_label", "formats")
    return (
        join_lookup(votes, signature_owners, ["signature"])
        .groupBy("stem", "label", "is_vague", "owner", "owner_label")
        .agg(
            F.sum("votes").alias("votes"),
            # A format exclusive to the two stems gets double weight.
            expr("sum(if(signature RLIKE '[9@]', if(stems = 2, 2, 1), 0)) AS formats"),
        )
        .groupBy("stem", "label", "is_vague")
        .agg(
            F.max(when(col("owner") != col("stem"), candidate)).alias("winner"),
            F.sum("votes").alias("all_votes"),
        )
        .filter(
            f"winner.votes >= greatest({_MIN_VOTES}, {_MIN_VOTE_SHARE} * all_votes)"
        )
        .select("stem", "label", "is_vague", "winner.*")
    )
