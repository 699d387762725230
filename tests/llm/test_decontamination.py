"""Test the prefix-filtered contamination join against a brute-force sliding-window search."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from lakecensus.llm.decontamination import drop_contaminated, find_contamination
from lakecensus.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    ASCII_LOWER,
    create_df,
    random_words,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, without_broadcasts

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = (text or "").translate(ASCII_LOWER)
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def build_window_index(items):
    window_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            window_index[words[i : i + 10]].add(item_id)
    return window_index


def matches_window(doc_window, item_window, containment):
    width = min(3, len(item_window))
    offsets = range(len(item_window) - width + 1)
    n_matches = sum(
        doc_window[i : i + width] == item_window[i : i + width] for i in offsets
    )
    return len(doc_window) == len(item_window) and n_matches >= math.ceil(
        containment * len(offsets)
    )


def brute_force_contamination(text, window_index, containment=1.0):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for length in {len(window) for window in window_index}:
        for i in range(len(words) - length + 1):
            doc_window = words[i : i + length]
            candidates = (
                window_index if containment < 1 else window_index.keys() & {doc_window}
            )
            for window in (
                w for w in candidates if matches_window(doc_window, w, containment)
            ):
                hit_positions.update(range(i, i + length))
                item_ids |= window_index[window] - {None}
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_handles_edge_cases_and_overlapping_windows_without_broadcasts(
    spark, containment
):
    rng = random.Random(4)
    passage = random_words(rng, 25)
    items = [(n, " ".join(rng.choices("abc", k=n))) for n in range(4, 14)]
    items += [(20, " ".join(passage)), (21, "Émile"), (22, "x-y")]
    items += [(None, "z"), (23, None), (24, "?")]
    items += [items[-6], (25, " ".join(passage[3:15]))]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(150))) for _ in range(30)]
    texts += [None, "", "Émile émile", "X, Y_z", "x", "y"]
    texts += [",".join(passage[:9]), "\n".join(passage[9:]).upper()]
    texts += [" ".join([*passage[:6], "changed", *passage[7:14]])]
    docs = [*enumerate(texts), (32, "Émile émile"), (32, "other"), (None, "z z")]

    with without_broadcasts(spark):
        results = find_contamination(
            with_conflicting_columns(create_df(spark, docs)),
            with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA)),
            min_containment=containment,
        ).collect()
    actual = []
    for row in results:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert len(hit_positions) == row.n_hit
        actual.append((row.doc_id, repr((row.n_words, hit_positions, row.item_ids))))
    window_index = build_window_index(items)
    expected = [
        (doc_id, repr(brute_force_contamination(text, window_index, containment)))
        for doc_id, text in docs
    ]
    assert_same_rows(actual, expected)


def test_drops_long_document_ending_in_benchmark_passage(spark):
    clean_rows = [(1, None), (2, "one two"), (2, "one two"), (None, "three")]
    long_text = "filler " * 500_000 + "one two three"
    docs_df = create_df(spark, [*clean_rows, (3, long_text), (None, "one two three")])
    docs_df = with_conflicting_columns(docs_df)
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(1, "One, two, three!")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_detects_full_benchmark_leak_with_shared_instructions(spark):
    instructions = "read the question below and then answer it with one single letter"
    items = [(n, f"{instructions} q{n}") for n in range(20_000)]
    docs = [(1, " ".join(text for _, text in items)), (2, f"please {instructions}")]
    result_df = find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
    )
    counts_df = result_df.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)")
    assert_same_rows(counts_df, [(1, 260_000, 260_000, 20_000), (2, 13, 12, 20_000)])


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert [row[:5] for row in result_df.collect()] == [(1, 2, 0, [], [])]


def test_matches_reference_on_documents_table(spark, medium_lake):
    window_index = build_window_index(
        table_rows(medium_lake, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in table_rows(medium_lake, "documents", "doc_id", "text"):
        n_words, hit_positions, item_ids = brute_force_contamination(text, window_index)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_lake), expected)
