"""Toxicity scoring with calibrated gradient-boosted trees over dense document-level features."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from lakecensus.llm.boosting import CalibratedTrees, fit_calibrated
from lakecensus.llm.frames import (
    column,
    join_narrow,
    pack_columns,
    select_as,
    unpack_columns,
)
from lakecensus.llm.scoring import score_texts
from lakecensus.llm.words import (
    TokenizedTexts,
    byte_class,
    hash_ranges,
    iter_chunks,
    letter_words,
    split_words,
    expand_counts,
)
from lakecensus.operators.partitioning import deduplicate_by_key
from lakecensus.sources.shipping import ship_library
from lakecensus.sources.workspace import materialize

# Common English insults. The lexicon of other words and languages is learned from the labels.
SEED_INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool freak idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag stupid trash worthless"
)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine tu toi vous votre tú usted vosotros"
)

FEATURES = (
    "log_words",
    "seed_density",
    "lexicon_density",
    "lexicon_weight_density",
    "strong_density",
    "strong_hits",
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "shouting_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Stem lengths in bytes. Words are looked up both whole and by stem to match unseen inflections.
_STEM_BYTES = (4, 5, 6, 7)
# Weights are smoothed log ratios of a term's frequency in toxic versus clean texts.
_LEXICON_WEIGHT, _STRONG_WEIGHT = 1.0, 2.0
_CAPITALS = byte_class(string.ascii_uppercase)
_PUNCTUATION = np.frombuffer(byte_class(string.punctuation), bool)
_LETTER = np.frombuffer(byte_class(string.ascii_letters, non_ascii=True), bool)
# Characters substituted for letters in obfuscated spellings such as "id1ot" and "st*pid".
_OBFUSCATION_CHARS = np.frombuffer(byte_class("013457@$*!#"), bool)
# The substitutions that map to a specific letter, and the corresponding letters.
_LOOKALIKES = "013457@$"
_LETTERS_MEANT = "oieastas"
_LOOKALIKE = byte_class(_LOOKALIKES)
_LOOKALIKE_TO_LETTER = np.frombuffer(
    bytes.maketrans(_LOOKALIKES.encode(), _LETTERS_MEANT.encode()), np.uint8
)


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems, with their counts in toxic and clean training texts.

    A word is counted once per text. ``base_odds`` is the toxic-to-clean ratio for an average term.
    """

    terms: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    base_odds: float

    def weigh(
        self, words: TokenizedTexts, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the weight of each word, using leave-one-out counts for training texts."""
        weights = np.zeros(len(words.hashes))
        is_first = None if train_labels is None else _is_first_occurrence(words)
        for word_idx, hashes in _extract_terms(words):
            term_idx = self.terms.get_indexer(hashes)
            word_idx = word_idx[term_idx >= 0]
            term_idx = term_idx[term_idx >= 0]
            toxic = self.toxic[term_idx]
            clean = self.clean[term_idx]
            if train_labels is not None:
                text_idx = words.owners[word_idx]
                pair_idx = pd.factorize(term_idx * len(train_labels) + text_idx)[0]
                held_out = np.bincount(pair_idx, is_first[word_idx])[pair_idx]
                toxic = toxic - held_out * train_labels[text_idx]
                clean = clean - held_out * (1 - train_labels[text_idx])
            weights[word_idx] = np.maximum(
                weights[word_idx],
                _smoothed_log_ratio(toxic, clean, self.base_odds, np.log),
            )
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and the calibrated trees that map ``FEATURES`` to a probability."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column between 0 and 1, replacing any input column of that name.

        The score depends only on the full text, and null text is treated as empty. Every row is
        scored independently, including duplicates.
        """
        return score_texts(docs, text_column, self._score, score="double")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.7, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        scored = self.score(pack_columns(docs, text=column(text_column)))
        return unpack_columns(scored.where(col("score") < threshold))

    def _score(self, texts: pa.Array) -> list[pa.Array]:
        return [pa.array(self.trees.probability(dense_features(texts, self.lexicon)))]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = 20_000,
    max_lexicon_terms: int = 50_000,
) -> ToxicityModel:
    """Train on up to ``max_training_rows`` labelled documents, sampled by lowest id hash.

    Term counts and features are computed in Spark; only the lexicon and the feature table are
    collected. Rows without an id or label are ignored, and the sample is deduplicated by text and
    label. With no labels every score is 0, and with a single class every score equals that label.
    """
    ship_library(docs.sparkSession)
    sampled_labels = select_as(labels, id=id_column, label=label_column).dropna()
    sampled_labels = sampled_labels.selectExpr(
        "xxhash64(string(id)) AS ticket", "int(boolean(label)) AS label"
    )
    sampled_labels = sampled_labels.orderBy("ticket", "label").limit(max_training_rows)
    texts = select_as(docs, id=id_column, text=text_column)
    texts = texts.selectExpr(
        "xxhash64(string(id)) AS ticket", "make_valid_utf8(text) AS text"
    )
    sample = join_narrow(texts, sampled_labels, ["ticket"])
    sample = sample.withColumn("ticket", xxhash64("label", "text"))
    sample = materialize(deduplicate_by_key(sample, ["ticket"]), "toxicity-sample")

    lexicon = _learn_lexicon(sample, max_lexicon_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features = dense_features(chunk["text"], lexicon, chunk["label"].to_numpy())
            yield pa.record_batch(
                [chunk["ticket"], chunk["label"], *features.T.copy()], column_names
            )

    column_names = ["ticket", "label", *FEATURES]
    schema = ", ".join(
        ["ticket long", "label int", *(f"{name} double" for name in FEATURES)]
    )
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("ticket")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return ToxicityModel(lexicon, fit_calibrated(features, table["label"].to_numpy()))


def dense_features(
    texts: pa.Array, lexicon: Lexicon, train_labels: np.ndarray | None = None
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Densities are per word and rates are per byte."""
    features = _word_features(
        _deobfuscate_words(texts), lexicon, train_labels
    ) | _style_features(texts)
    return np.column_stack([features[name] for name in FEATURES])


def _deobfuscate_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, normalizing lookalike characters between letters ("f00l" becomes "fool")."""
    runs = split_words(texts, _LOOKALIKE)
    data = runs.data.copy()
    inside_word = _LETTER[data[runs.starts - 1]] & _LETTER[data[runs.ends]]
    run_idx, offsets = expand_counts((runs.ends - runs.starts) * inside_word)
    positions = runs.starts[run_idx] + offsets
    data[positions] = _LOOKALIKE_TO_LETTER[data[positions]]
    buffers = pa.py_buffer(runs.text_starts), pa.py_buffer(data)
    return letter_words(pa.StringArray.from_buffers(len(texts), *buffers))


def _word_features(
    words: TokenizedTexts, lexicon: Lexicon, train_labels: np.ndarray | None
) -> dict[str, np.ndarray]:
    def sum_per_text(
        word_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[word_idx], values, len(words.counts))

    def max_per_text(word_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(words.counts))
        np.maximum.at(result, words.owners[word_idx], values)
        return result

    seed_hits, pronoun_hits = (
        _find_word_positions(vocabulary, words)
        for vocabulary in (SEED_INSULTS, SECOND_PERSON)
    )
    weights = lexicon.weigh(words, train_labels)
    weights[seed_hits] = np.maximum(weights[seed_hits], _STRONG_WEIGHT)
    hits = np.flatnonzero(weights >= _LEXICON_WEIGHT)
    strong_hits = hits[weights[hits] >= _STRONG_WEIGHT]
    word_counts = np.maximum(words.counts, 1)
    return {
        "log_words": np.log1p(words.counts),
        "seed_density": sum_per_text(seed_hits) / word_counts,
        "lexicon_density": sum_per_text(hits) / word_counts,
        "lexicon_weight_density": sum_per_text(hits, weights[hits] ** 2) / word_counts,
        "strong_density": sum_per_text(strong_hits) / word_counts,
        "strong_hits": sum_per_text(strong_hits),
        "strongest_term": max_per_text(hits, weights[hits]),
        "second_person_density": sum_per_text(pronoun_hits) / word_counts,
        "second_person_proximity": max_per_text(
            hits, _inverse_nearest_distance(hits, pronoun_hits, words.owners)
        ),
    }


def _find_word_positions(vocabulary: str, words: TokenizedTexts) -> np.ndarray:
    return np.flatnonzero(
        np.isin(words.hashes, letter_words(pa.array([vocabulary])).hashes)
    )


def _inverse_nearest_distance(
    positions: np.ndarray, targets: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target in the same text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    next_idx = np.searchsorted(targets, positions)
    nearest = targets[np.clip([next_idx - 1, next_idx], 0, len(targets) - 1)]
    return (
        (text_idx[nearest] == text_idx[positions])
        / np.maximum(abs(nearest - positions), 1)
    ).max(axis=0)


def _style_features(texts: pa.Array) -> dict[str, np.ndarray]:
    capitals = split_words(texts, _CAPITALS)
    data = capitals.data
    text_lengths = np.diff(capitals.text_starts)
    run_lengths = capitals.ends - capitals.starts

    def rate_per_byte(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, capitals.text_starts)) / text_lengths

    # Skip spaces and lowercase letters: they make up most of a text and are never counted here.
    candidates = np.flatnonzero((data - np.uint8(ord("a")) > 25) & (data != ord(" ")))
    substitutions = candidates[_OBFUSCATION_CHARS[data[candidates]]]
    inside_word = _LETTER[data[substitutions - 1]] & _LETTER[data[substitutions + 1]]
    return {
        "capitals_rate": np.bincount(capitals.owners, run_lengths, len(text_lengths))
        / text_lengths,
        "shouting_rate": np.bincount(
            capitals.owners, run_lengths * (run_lengths > 2), len(text_lengths)
        )
        / text_lengths,
        "punctuation_rate": rate_per_byte(candidates[_PUNCTUATION[data[candidates]]]),
        "exclamation_rate": rate_per_byte(candidates[data[candidates] == ord("!")]),
        "obfuscation_rate": rate_per_byte(substitutions[inside_word]),
    }


def _extract_terms(words: TokenizedTexts) -> Sequence[tuple[np.ndarray, np.ndarray]]:
    """Return a (word indices, term hashes) pair for whole words and for each stem length."""
    terms = [(np.arange(len(words.hashes)), words.hashes.view(np.int64))]
    lengths = words.ends - words.starts
    for stem_length in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= stem_length)
        stems = hash_ranges(
            words.data, words.starts[word_idx], words.starts[word_idx] + stem_length
        )
        # Invert the hash so that a stem does not collide with the whole word of the same spelling.
        terms.append((word_idx, ~stems.view(np.int64)))
    return terms


def _is_first_occurrence(words: TokenizedTexts) -> np.ndarray:
    """Return a mask marking the first occurrence of each word within its text."""
    return ~pd.Index(words.hashes + words.owners.astype(np.uint64)).duplicated()


def _smoothed_log_ratio(toxic, clean, base_odds, log):
    """Return the smoothed log ratio of observed to expected toxic counts, for arrays or columns."""
    return log((toxic + 0.5) / (clean * base_odds + 0.5 + base_odds))


def _learn_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _deobfuscate_words(chunk["text"])
            labels = chunk["label"].to_numpy()
            is_first = _is_first_occurrence(words)
            is_first_in_toxic = is_first & (labels[words.owners] == 1)
            for word_idx, hashes in _extract_terms(words):
                term_idx, terms = pd.factorize(hashes)
                toxic = np.bincount(
                    term_idx[is_first_in_toxic[word_idx]], minlength=len(terms)
                )
                total = np.bincount(term_idx[is_first[word_idx]], minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic, "clean": total - toxic}
                )

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = sample.mapInArrow(count_terms, "term long, toxic long, clean long")
    counts = materialize(counts.groupBy("term").agg(*sums), "term-counts")
    total_toxic, total_clean = counts.agg(*sums).first()
    base_odds = ((total_toxic or 0) + 1) / ((total_clean or 0) + 1)

    # Subtract one clean count, since leave-one-out weighting can raise the weights in a clean text.
    weight = _smoothed_log_ratio(
        col("toxic"), greatest(col("clean") - 1, lit(0)), base_odds, F.log
    )
    top_terms = (
        counts.where(weight >= _LEXICON_WEIGHT)
        .orderBy(weight.desc(), "term")
        .limit(max_terms)
    )
    terms, toxic, clean = (values.to_numpy() for values in top_terms.toArrow().columns)
    return Lexicon(pd.Index(terms), toxic, clean, base_odds)
