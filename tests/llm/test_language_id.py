"""Test language identification: held-out accuracy, backoff order and edge cases."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lakecensus.llm.language_id import train_language_model
from lakecensus.llm.queries import document_languages
from lakecensus.sources.workspace import scratch_scope
from tests.llm.corpus import (
    create_df,
    random_words,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, without_broadcasts

LABELLED_SCHEMA = "lang string, text string"


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    # Synthetic languages. "tutu" is in the first's vocabulary, but its n-grams match the second.
    train_rows = [
        ("first", "kala mala sala kalama " * 50 + "tutu"),
        ("second", "tutut ututu tutur rututu " * 40),
        ("greek", "Λόγος και έργο"),
        ("first", None),
        (None, "zzz"),
    ]
    expected = [
        ("first", "Tutu!"),
        ("second", "tututu"),
        ("first", "malaka"),
        ("second", "qqrqq"),
        ("greek", "«ΛΌΓΟ»"),
        ("first", "中文"),
        ("second", "kala " * 100_000 + "tutut " * 400_000),
        ("und", None),
        ("und", ""),
        ("und", "12 — 😀 ́"),
        ("und", ""),
    ]
    model = train_language_model(
        with_conflicting_columns(create_df(spark, train_rows, LABELLED_SCHEMA))
    )
    predictions = model.identify(
        with_conflicting_columns(create_df(spark, expected, LABELLED_SCHEMA))
    ).collect()
    assert_same_rows([(row.lang_pred, row.text) for row in predictions], expected)
    scores = {row.text: row.score for row in predictions}
    assert scores[None] == 0 and scores["中文"] == 1 / 3 and 0.9 < scores["Tutu!"] <= 1


def test_uses_words_and_ngrams_seen_once_in_large_corpus(spark):
    # Synthetic languages. Only the first has "tutu" and the letter z, once in a million words.
    train_rows = [("first", "kala " * 1_100_000 + "tutu zz"), ("second", "tutut ututu")]
    model = train_language_model(create_df(spark, train_rows, LABELLED_SCHEMA))
    predictions = model.identify(create_df(spark, [(1, "tutu"), (2, "zzz")])).collect()
    assert [(row.lang_pred, row.score > 0.8) for row in predictions] == [
        ("first", True)
    ] * 2


def test_spilled_model_matches_in_memory_model(spark):
    # Synthetic languages built from random words.
    rng = random.Random(7)
    vocab = {
        "first": random_words(rng, 90, "abcdé"),
        "second": random_words(rng, 60, "cdé𐐨g"),
    }
    train_data = [
        (lang, " ".join(words + words[:2] * 40)) for lang, words in vocab.items()
    ]
    train_data = create_df(
        spark, [*train_data, ("second", vocab["first"][0])], LABELLED_SCHEMA
    )
    known_words = [*vocab["first"], *vocab["second"]]
    texts = [
        " ".join(rng.sample(known_words, 2) + random_words(rng, 2, "ac𐐨xy"))
        for _ in range(40)
    ]
    texts += [*known_words, "a", "xax xax", "中文", "12 ́", "", None, None, texts[0]]
    docs_df = with_conflicting_columns(create_df(spark, enumerate(texts)))

    def train_and_predict(**kwargs):
        return sorted(
            train_language_model(train_data, **kwargs).identify(docs_df).collect()
        )

    spilled = train_and_predict(max_terms=20)
    in_memory = train_and_predict()
    assert [row[:-1] for row in spilled] == [row[:-1] for row in in_memory]
    assert [row.score for row in spilled] == pytest.approx(
        [row.score for row in in_memory]
    )


def test_model_just_over_max_terms_spills_only_excess_words(spark):
    # Synthetic languages in which a word's frequency equals its length.
    train_rows = [("first", ("a" * n + " ") * n) for n in range(1, 41)] + [
        ("second", "a" * 40)
    ]
    model = train_language_model(
        create_df(spark, train_rows, LABELLED_SCHEMA), max_terms=39
    )
    assert len(model.common.gain) == 39
    assert_same_rows(model.words.select("term"), [("a",), ("aa",)])


def test_rare_words_that_cannot_change_prediction_are_not_materialized(spark):
    # Synthetic languages. One in ten words in each text is random.
    rng = random.Random(3)
    rare_texts = [" ".join(random_words(rng, 500)) for _ in range(40)]
    texts = [("first", "kala " * 4500 + words) for words in rare_texts[:20]]
    texts += [("second", "tutu " * 4500 + words) for words in rare_texts[20:]]
    docs_df = create_df(spark, texts, LABELLED_SCHEMA)
    model = train_language_model(docs_df, max_terms=2)
    with scratch_scope(spark) as scratch_dirs:
        predictions = (
            model.identify(docs_df).select("lang_pred", "text", "score").collect()
        )
        files = [
            file
            for uri in scratch_dirs
            for file in Path(urlparse(uri).path).glob("*.parquet")
        ]
        bytes_written = sum(file.stat().st_size for file in files)
    assert sorted(predictions) == sorted((lang, text, 1.0) for lang, text in texts)
    assert 0 < bytes_written < sum(map(len, rare_texts)) / 5


def test_rare_words_can_outweigh_common_words(spark):
    # Synthetic languages. "tutut" is a rare word in the second; "ututu" matches only its n-grams.
    train_data = [
        ("first", "kala " * 50),
        ("second", "tutu " * 50 + "tutut " * 49),
        ("third", "xy"),
    ]
    train_data = create_df(spark, train_data, LABELLED_SCHEMA)
    texts = [
        "kala " * 200 + word * n
        for word in ("tutut ", "ututu ")
        for n in range(0, 300, 3)
    ]
    docs_df = create_df(spark, enumerate(texts))
    in_memory = sorted(train_language_model(train_data).identify(docs_df).collect())
    with without_broadcasts(spark):
        spilled = sorted(
            train_language_model(train_data, max_terms=2).identify(docs_df).collect()
        )
    assert len({(row.lang_pred, row.score == 1) for row in in_memory}) == 4
    assert [row[:-1] for row in spilled] == [row[:-1] for row in in_memory]
    assert [row.score for row in spilled] == pytest.approx(
        [row.score for row in in_memory], abs=1e-12
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert model.identify(empty_df).isEmpty()
    assert model.identify(create_df(spark, [(1, "word")])).first()[2:] == ("und", 0)


def test_held_out_accuracy(spark, medium_lake):
    labels = dict(table_rows(medium_lake, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium_lake).collect()
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert_same_rows([row[:2] for row in predictions], expected_split)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions)
