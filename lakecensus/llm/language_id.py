"""Word-level language identification with backoff to progressively shorter character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    unhex,
    when,
)

from lakecensus.llm.frames import column, pack_columns, select_as, unpack_columns
from lakecensus.llm.scoring import score_texts
from lakecensus.llm.words import (
    SMALL_BATCH_CONF,
    TokenizedTexts,
    to_list_array,
    hash_ranges,
    iter_chunks,
    letter_words,
    expand_counts,
    is_run_start,
)
from lakecensus.operators.partitioning import deduplicate_by_key, join_lookup
from lakecensus.sources.shipping import ship_library
from lakecensus.sources.workspace import materialize, session_defaults

UNDETERMINED = "und"
# Smoothing: a word or n-gram unseen in a language gets this fraction of the minimum frequency.
_UNSEEN_TERM_SHARE = 0.1
# A small corpus overestimates the minimum frequency, so assume at least this many words.
_MIN_CORPUS_WORDS = 2_000_000
# If the other languages total less than this probability, the top score rounds to exactly 1.0.
_NEGLIGIBLE_SHARE = np.finfo(np.float64).eps / 8


@dataclass(frozen=True)
class _TermFrequencies:
    """Sparse index from term hash to the log-frequency gain of each language containing it."""

    terms: pd.Index
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> _TermFrequencies:
        entries = entries.sort_by("term")
        terms, language, gain = (
            entries[name].to_numpy() for name in ("term", "language", "gain")
        )
        starts = np.flatnonzero(is_run_start(terms))
        return cls(
            pd.Index(terms[starts]), np.append(starts, len(terms)), language, gain
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each term hash, or -1 if it is out of vocabulary."""
        return self.terms.get_indexer(hashes.view(np.int64))

    def add(
        self,
        scores: np.ndarray,
        text_idx: np.ndarray,
        term_idx: np.ndarray,
        weights: np.ndarray,
    ):
        """Add the weighted gains of in-vocabulary terms to their texts' scores, in place."""
        match_idx, offsets = expand_counts(
            self.bounds[term_idx + 1] - self.bounds[term_idx]
        )
        entry_idx = self.bounds[term_idx][match_idx] + offsets
        flat_idx = text_idx[match_idx] * scores.shape[1] + self.language[entry_idx]
        gains = np.bincount(
            flat_idx, self.gain[entry_idx] * weights[match_idx], scores.size
        )
        scores += gains.reshape(scores.shape)

    def add_words(self, scores: np.ndarray, words: TokenizedTexts) -> np.ndarray:
        """Add word gains to ``scores`` and return the indices of out-of-vocabulary words."""
        term_idx = self.find(words.hashes)
        in_vocab = term_idx >= 0
        self.add(
            scores, words.owners[in_vocab], term_idx[in_vocab], np.ones(in_vocab.sum())
        )
        return np.flatnonzero(~in_vocab)


@dataclass(frozen=True)
class LanguageModel:
    """In-memory word and n-gram model, with ``languages`` ordered by descending word count."""

    languages: tuple[str, ...]
    words: _TermFrequencies
    ngrams: _TermFrequencies
    longest_ngram: int

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` to every row, replacing existing columns of those names.

        Every word contributes to the prediction. ``score`` is the confidence, from 0 to 1, and ties
        go to the more frequent language. The result is ``und`` with score 0 if the text is null or
        has no letters, or the model is empty. Rows, including duplicates, are scored independently.
        """
        return score_texts(
            docs, text_column, self._identify, lang_pred="string", score="double"
        )

    def _identify(self, texts: pa.Array) -> list[pa.Array]:
        words = letter_words(texts)
        scores = np.zeros((len(texts), max(1, len(self.languages))))
        oov_idx = self.words.add_words(scores, words)
        self._back_off(scores, words, oov_idx)
        return _predict_languages(self.languages, scores, words, _has_letter(texts))

    def _back_off(
        self, scores: np.ndarray, words: TokenizedTexts, oov_idx: np.ndarray
    ) -> None:
        """Score each out-of-vocabulary word by the mean gain of its longest known n-grams."""
        # Copy the words into a buffer, space-padded on both sides, to find UTF-8 character offsets.
        widths = words.ends[oov_idx] - words.starts[oov_idx] + 2
        word_idx, offsets = expand_counts(widths)
        data = np.append(
            words.data[words.starts[oov_idx][word_idx] + offsets - 1],
            np.zeros(8, np.uint8),
        )
        data[np.cumsum(widths) - 1] = data[np.cumsum(widths) - widths] = ord(" ")
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        bounds = np.searchsorted(char_starts, np.append(0, np.cumsum(widths)))
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        text_idx = words.owners[oov_idx]

        for n in range(self.longest_ngram, 0, -1):
            word_idx, offsets = expand_counts(np.maximum(lengths - n + 1, 0))
            pos = starts[word_idx] + offsets
            term_idx = self.ngrams.find(
                hash_ranges(data, char_starts[pos], char_starts[pos + n])
            )
            word_idx = word_idx[term_idx >= 0]
            term_idx = term_idx[term_idx >= 0]
            hits = np.bincount(word_idx, minlength=len(starts))
            self.ngrams.add(scores, text_idx[word_idx], term_idx, 1 / hits[word_idx])
            starts = starts[hits == 0]
            lengths = lengths[hits == 0]
            text_idx = text_idx[hits == 0]


@dataclass(frozen=True)
class DistributedLanguageModel:
    """A model too large to broadcast, stored as DataFrames of ``term`` and per-language ``gains``.

    Only the ``common`` words are broadcast. A text's other words are looked up with a join, unless
    the per-word upper bound ``highest_gain`` shows they cannot change its prediction or score.
    """

    languages: tuple[str, ...]
    common: _TermFrequencies
    words: DataFrame
    ngrams: DataFrame
    longest_ngram: int
    highest_gain: float

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Predict languages like ``LanguageModel.identify``. Scans the input more than once."""
        text = make_valid_utf8(coalesce(column(text_column), lit("")))
        digest = unhex(sha2(text, 256))
        texts = score_texts(
            docs.select(digest.alias("digest"), text.alias("text")),
            "text",
            partial(
                _score_common_words, self.languages, self.common, self.highest_gain
            ),
            lang_pred="string",
            score="double",
            common="array<double>",
            rare="array<string>",
            n_words="long",
        )
        texts = deduplicate_by_key(texts.drop("text"), ["digest"])
        texts = texts.withColumn("number", monotonically_increasing_id())
        with session_defaults(docs.sparkSession, SMALL_BATCH_CONF):
            texts = materialize(texts, "evidence")

        resolved = texts.where("size(rare) = 0").select("digest", "lang_pred", "score")
        predictions = resolved.unionByName(
            self._with_rare_words(texts.where("size(rare) > 0"))
        )
        joined = join_lookup(pack_columns(docs, digest=digest), predictions, ["digest"])
        return unpack_columns(joined, lang_pred=col("lang_pred"), score=col("score"))

    def _with_rare_words(self, texts: DataFrame) -> DataFrame:
        """Add ``rare`` word gains to the ``common`` scores and return the final predictions."""
        rare = texts.select("number", explode("rare").alias("term"))
        rare = join_lookup(
            rare, self._gains_of(rare.select("term").distinct()), ["term"]
        )
        rare = rare.groupBy("number").agg(self._each_language(F.sum))
        scores_sql = (
            "coalesce(zip_with(common, gains, (a, b) -> a + b), common) AS scores"
        )
        scored = texts.join(rare, "number", "left").selectExpr("*", scores_sql)
        scored = scored.withColumn("best", array_max("scores"))
        lang_pred = lit(list(self.languages))[
            expr("int(array_position(scores, best)) - 1")
        ]
        softmax_sql = "1 / aggregate(scores, 0D, (sum, s) -> sum + exp((s - best) / sqrt(n_words + 1)))"
        return scored.select(
            "digest", lang_pred.alias("lang_pred"), expr(softmax_sql).alias("score")
        )

    def _gains_of(self, words: DataFrame) -> DataFrame:
        """Look up each word's gains, backing off to the mean of its longest known n-grams."""
        # Materialize so a small word list can be broadcast, avoiding a shuffle of the vocabulary.
        words = materialize(words, "rare-words")
        known_words = self.words.join(words, "term", "left_semi")
        words = materialize(words.join(known_words, "term", "left"), "word-gains")
        resolved = words.where("gains IS NOT NULL")
        for n in range(self.longest_ngram, 0, -1):
            unresolved = words.where("gains IS NULL")
            if unresolved.isEmpty():
                break
            padded = expr("concat(' ', term, ' ')")
            ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{n}}}))."))
            ngrams = unresolved.select("term", explode_outer(ngrams).alias("ngram"))
            known_ngrams = self.ngrams.where(f"size = {n}").selectExpr(
                "term AS ngram", "gains"
            )
            joined = join_lookup(ngrams, known_ngrams, ["ngram"], "left")
            words = materialize(
                joined.groupBy("term").agg(self._each_language(avg)), "word-gains"
            )
            resolved = resolved.unionByName(words.where("gains IS NOT NULL"))
        return resolved

    def _each_language(self, agg_func: Callable[[Column], Column]) -> Column:
        """Aggregate ``gains`` per language, returning null for a group with no gains."""
        gains = [agg_func(col("gains")[i]) for i in range(len(self.languages))]
        return when(gains[0].isNotNull(), array(*gains)).alias("gains")


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    longest_ngram: int = 4,
    max_terms: int = 2_000_000,
) -> LanguageModel | DistributedLanguageModel:
    """Train a model from word and n-gram counts, ignoring rows without a label or text.

    Words are lowercased runs of letters, and n-grams include the space on either side of a word.
    The vocabulary is not pruned. A model with at most ``max_terms`` words and ``max_terms`` n-grams
    is broadcast in full. A larger one stays in DataFrames, and only its most frequent words, up to
    ``max_terms``, are broadcast. Both produce the same results.
    """
    ship_library(docs.sparkSession)
    labelled = select_as(docs, lang=label_column, text=text_column).where(
        "lang IS NOT NULL"
    )
    words = labelled.selectExpr("string(lang)", "make_valid_utf8(text) AS text")
    words = words.mapInArrow(_count_words, "lang string, term string, n long")
    words = materialize(
        words.groupBy("lang", "term").agg(F.sum("n").alias("n")), "word-counts"
    )
    sliding_ngrams = regexp_extract_all("padded", lit(f"(?=(.{{1,{longest_ngram}}}))."))
    ngrams = (
        words.selectExpr("lang", "n", "concat(' ', term, ' ') AS padded")
        .select("lang", "n", explode(sliding_ngrams).alias("longest"))
        .groupBy("lang", "longest")
        .agg(F.sum("n").alias("n"))
        .selectExpr("*", "explode(sequence(1, length(longest))) AS size")
        .groupBy("lang", expr("left(longest, size) AS term"))
        .agg(F.sum("n").alias("n"))
        .where("term != ' '")
    )
    ngrams = materialize(ngrams, "ngram-counts").withColumn("size", length("term"))
    counts = words.withColumn("size", lit(0)).unionByName(ngrams)

    totals = counts.groupBy("lang", "size").agg(
        F.sum("n").alias("total"), F.min("n").alias("least"), count("*").alias("terms")
    )
    totals = materialize(totals, "totals")
    ranked = sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
    word_stats = [row for row in ranked if row.size == 0]
    ngram_stats = [row for row in ranked if row.size > 0]
    languages = tuple(row.lang for row in word_stats)
    singleton_freq = max(1, len(languages)) / _MIN_CORPUS_WORDS
    min_word_freq = min(
        [singleton_freq, *(row.least / row.total for row in word_stats)]
    )
    min_ngram_freq = min(
        [
            singleton_freq * longest_ngram,
            *(row.least / row.total for row in ngram_stats),
        ]
    )
    min_freq = when(col("size") == 0, min_word_freq).otherwise(min_ngram_freq)
    frequency = col("n") / col("total")
    lang_idx = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    entries = join_lookup(counts, totals, ["lang", "size"]).select(
        "term",
        "size",
        lang_idx.cast("int").alias("language"),
        log(frequency / (min_freq * _UNSEEN_TERM_SHARE)).cast("float").alias("gain"),
        "n",
    )
    if any(
        sum(row.terms for row in stats) > max_terms
        for stats in (word_stats, ngram_stats)
    ):
        # Relative frequencies never exceed 1, which bounds the gain.
        highest_gain = -np.log(min(min_word_freq, min_ngram_freq) * _UNSEEN_TERM_SHARE)
        return _build_distributed_model(
            entries, languages, longest_ngram, highest_gain, max_terms
        )
    entries = _collect_hashed(entries)
    is_word = pc.equal(entries["size"], 0)
    tables = (
        _TermFrequencies.of(entries.filter(mask))
        for mask in (is_word, pc.invert(is_word))
    )
    return LanguageModel(languages, *tables, longest_ngram)


def _build_distributed_model(
    entries: DataFrame,
    languages: tuple[str, ...],
    longest_ngram: int,
    highest_gain: float,
    max_terms: int,
) -> DistributedLanguageModel:
    gains = (expr(f"max(if(language = {i}, gain, 0F))") for i in range(len(languages)))
    terms = entries.groupBy("size", "term")
    terms = terms.agg(array(*gains).alias("gains"), F.sum("n").alias("n"))
    terms = materialize(terms, "term-gains")
    words = terms.where("size = 0")
    ngrams = terms.where("size > 0")
    word_gains = words.selectExpr("*", "posexplode(gains) AS (language, gain)").where(
        "gain > 0"
    )
    is_common = col("n") > _find_frequency_cutoff(word_gains, max_terms)
    common = _TermFrequencies.of(_collect_hashed(word_gains.where(is_common)))
    rare = words.where(~is_common).select("term", "gains")
    return DistributedLanguageModel(
        languages, common, rare, ngrams, longest_ngram, highest_gain
    )


def _find_frequency_cutoff(entries: DataFrame, max_terms: int) -> int:
    """Return the lowest count such that at most ``max_terms`` entries have a higher ``n``."""
    # A single-partition window is safe: N words yield fewer than sqrt(2 N) distinct counts.
    running_total = F.sum("count").over(Window.orderBy(desc("n")))
    counts = entries.groupBy("n").count().withColumn("so_far", running_total)
    return counts.where(col("so_far") > max_terms).agg(F.max("n")).first()[0] or 0


def _collect_hashed(entries: DataFrame) -> pa.Table:
    entries = entries.select("term", "size", "language", "gain")
    hashed = entries.mapInArrow(
        _hash_terms, "term long, size int, language int, gain float"
    )
    return hashed.toArrow()


def _score_common_words(
    languages: tuple[str, ...],
    common: _TermFrequencies,
    highest_gain: float,
    texts: pa.Array,
) -> list[pa.Array]:
    """Return each text's common-word prediction, per-language scores, rare words and word count.

    The per-language scores and rare words are empty when the prediction is already final.
    """
    words = letter_words(texts)
    has_letter = _has_letter(texts)
    scores = np.zeros((len(texts), len(languages)))
    rare_idx = common.add_words(scores, words)
    n_rare = np.bincount(words.owners[rare_idx], minlength=len(texts))

    # Worst case: each rare word adds the maximum gain to every language except the top one.
    margins = (
        scores - scores.max(axis=1, keepdims=True) + highest_gain * n_rare[:, None]
    )
    margins[np.arange(len(texts)), scores.argmax(axis=1)] = -np.inf
    is_ambiguous = _temper_scores(margins, words).max(axis=1) > np.log(
        _NEGLIGIBLE_SHARE / len(languages)
    )
    unresolved = is_ambiguous & has_letter & (n_rare > 0)
    return [
        *_predict_languages(languages, scores, words, has_letter),
        to_list_array(scores[unresolved].ravel(), len(languages) * unresolved),
        to_list_array(
            words.strings(rare_idx[unresolved[words.owners[rare_idx]]]),
            n_rare * unresolved,
        ),
        pa.array(words.counts),
    ]


def _predict_languages(
    languages: tuple[str, ...],
    scores: np.ndarray,
    words: TokenizedTexts,
    has_letter: np.ndarray,
) -> list[pa.Array]:
    """Return each text's top-scoring language and its softmax probability."""
    logits = _temper_scores(scores - scores.max(axis=1, keepdims=True), words)
    has_prediction = has_letter & bool(languages)
    label_idx = np.where(has_prediction, scores.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED])
    return [
        labels.take(label_idx),
        pa.array(has_prediction / np.exp(logits).sum(axis=1)),
    ]


def _temper_scores(scores: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Apply length-based temperature scaling, since the words of a text are not independent."""
    return scores / np.sqrt(words.counts + 1)[:, None]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = letter_words(chunk["text"])
        lang_idx = (
            chunk["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        codes, uniques = pd.factorize(words.hashes + lang_idx[words.owners])
        word_idx = np.empty(len(uniques), np.int64)
        word_idx[codes] = np.arange(len(codes))
        lang = chunk["lang"].take(words.owners[word_idx])
        term = words.strings(word_idx)
        yield pa.record_batch({"lang": lang, "term": term, "n": np.bincount(codes)})


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = batch["term"].cast(pa.binary())
        data = np.frombuffer(b"".join([*terms.to_pylist(), bytes(8)]), np.uint8)
        lengths = pc.binary_length(terms).to_numpy()
        hashes = hash_ranges(data, np.cumsum(lengths) - lengths, np.cumsum(lengths))
        yield batch.set_column(0, "term", pa.array(hashes.view(np.int64)))
