"""Tests for toxicity features, boosted trees and held-out accuracy. The insults are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from lakecensus.llm.boosting import fit_calibrated, fit_isotonic
from lakecensus.llm.queries import in_fold, read_table, toxicity_scores
from lakecensus.llm.toxicity import (
    FEATURES,
    Lexicon,
    dense_features,
    train_toxicity_model,
)
from tests.llm.corpus import (
    create_df,
    random_words,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_dense_features():
    empty = np.zeros(0, np.int64)
    texts = pa.array(["YOU big idiot!", "you", "idiot", "st*pid l0ser", None])
    feature_matrix = dense_features(texts, Lexicon(pd.Index(empty), empty, empty, 1.0))
    features = dict(zip(FEATURES, feature_matrix.T))
    assert features["seed_density"] == pytest.approx([1 / 3, 0, 1, 1 / 3, 0])
    assert features["second_person_proximity"] == pytest.approx([1 / 2, 0, 0, 0, 0])
    assert features["shouting_rate"] == pytest.approx([3 / 15, 0, 0, 0, 0])
    assert features["punctuation_rate"] == pytest.approx([1 / 15, 0, 0, 1 / 13, 0])
    assert features["obfuscation_rate"] == pytest.approx([0, 0, 0, 2 / 13, 0])


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("Id1ot f00l a$$hole", 3),
        ("@idiot idiot1 idiot!fool", 4),
        ("é1é 1", 0),
        ("", 0),
        (None, 0),
    ],
)
def test_detects_obfuscated_insults(text, hits):
    empty = np.zeros(0, np.int64)
    texts = pa.array(["skipped", "f0", text, "0l"])[1:]
    feature_matrix = dense_features(texts, Lexicon(pd.Index(empty), empty, empty, 1.0))
    assert list(feature_matrix[:, FEATURES.index("strong_hits")]) == [0, hits, 0]


def test_isotonic_pools_violators_and_ties():
    scores = np.array([1.0, 2, 3, 4, 5, 5, 5, 6])
    labels = np.array([0, 1, 0, 0, 1, 0, 1, 1])
    fitted = np.interp(scores, *fit_isotonic(scores, labels))
    assert fitted == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 2 / 3, 2 / 3, 2 / 3, 1])


def test_calibrated_trees_recover_interaction_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 4))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] > 0.5), 0.8, 0.1)
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    model = fit_calibrated(features[:6000], labels[:6000])
    assert abs(model.probability(features[6000:]) - true_probs[6000:]).mean() < 0.04


def test_learns_new_insults_and_handles_edge_case_rows(spark):
    rng = random.Random(8)
    vocabulary = random_words(rng, 200)

    def make_text(num_words, num_insults):
        words = rng.choices(vocabulary, k=num_words) + rng.choices(
            ["zorgly", "zorgon"], k=num_insults
        )
        return " ".join(words)

    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    train_rows = [(n, make_text(rng.randint(5, 90), 3 * label)) for n, label in labels]
    edge_case_labels = [labels[0], (300, 0), (1, None), (None, 1)]
    model = train_toxicity_model(
        with_conflicting_columns(
            create_df(spark, [*train_rows, train_rows[0], (300, None), (None, "x")])
        ),
        with_conflicting_columns(
            create_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
        ),
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, make_text(50, 0)),
        (None, make_text(300_000, 0)),
        (2, ""),
    ]
    toxic_rows = [
        (4, make_text(50, 0) + " Zorgish zorgers, ZORGED!"),
        (None, make_text(300_000, 15_000)),
    ]
    toxic_rows.append((5, make_text(50, 0) + " z0rgly z0rg0n Z0RGLY"))
    docs_df = with_conflicting_columns(create_df(spark, clean_rows + toxic_rows))
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = create_df(spark, [(1, "one"), (2, "two")])
    model = train_toxicity_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert {row.score for row in model.score(docs_df).collect()} == {score}


def test_held_out_accuracy_without_label_leakage(spark, medium_lake, tmp_path):
    scored = toxicity_scores(spark, medium_lake).collect()
    assert len(scored) == len(table_rows(medium_lake, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )

    true_labels = dict(table_rows(medium_lake, "labels", "doc_id", "toxic"))
    clean_rows, toxic_rows = (
        [r for r in scored if r.held_out and true_labels.get(r.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean([row.predicted for row in toxic_rows]) >= 0.75
    assert np.mean([row.predicted for row in clean_rows]) <= 0.02

    (tmp_path / "documents.parquet").symlink_to(f"{medium_lake}/documents.parquet")
    flipped_label = when(in_fold(3, 1), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, medium_lake, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scored)
