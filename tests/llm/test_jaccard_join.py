"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from lakecensus.llm import group_links, jaccard_join
from lakecensus.llm.jaccard_join import drop_near_duplicates, near_duplicates
from lakecensus.llm.queries import near_copies
from tests.llm.corpus import (
    ASCII_LOWER,
    create_df,
    split_on_whitespace,
    random_words,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, without_broadcasts


def brute_force_jaccard_clusters(docs, width=5, threshold=Fraction(3, 4)):
    shingles = {}
    for doc_id, text in docs:
        words = split_on_whitespace((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[i : i + width]) for i in starts}
    degrees = Counter()
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [(i, len(shingles[i]), min(components[i]), degrees[i]) for i in shingles]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i : i + 1] = random_words(rng, rng.randrange(3))
    return words


def make_edge_case_corpus():
    rng = random.Random(5)
    base, boilerplate, chain_words = (random_words(rng, n) for n in (150, 60, 400))
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 1, 2, 3, 5, 8]))
        for _ in range(150)
    ]
    texts += [chain_words[i : i + 100] for i in range(0, 300, 9)]
    texts += [boilerplate + random_words(rng, rng.randrange(40)) for _ in range(60)]
    for length in range(8, 80, 3):
        words = random_words(rng, length)
        texts += [
            words,
            apply_random_edits(rng, words, 1),
            words[: 4 + (length - 4) * 3 // 4],
        ]
    texts += [rng.choices("ab", k=rng.randrange(1, 30)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(3, 4)), (2, Fraction(1, 2))]
)
def test_handles_transitive_matches_boilerplate_and_multi_block_groups(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(group_links, "BLOCK_TOKENS", 4000)
    monkeypatch.setattr(jaccard_join, "LANE_SETS", 20)
    docs = make_edge_case_corpus()
    result_df = near_duplicates(
        create_df(spark, docs), width=width, threshold=float(threshold)
    )
    assert_same_rows(
        result_df.drop("n_rows"), brute_force_jaccard_clusters(docs, width, threshold)
    )


def test_skips_pairwise_comparison_for_large_near_duplicate_and_template_groups(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = random_words(rng, 150)
    template = random_words(rng, 100)
    texts = [[*original, f"tail{n}"] for n in range(3000)]
    texts += [template + [f"own{n}.{k}" for k in range(20)] for n in range(3000)]
    captured_dfs = []
    assign_work_units = group_links._deal_into_units
    monkeypatch.setattr(
        group_links,
        "_deal_into_units",
        lambda df: captured_dfs.append(df) or assign_work_units(df),
    )

    result_df = near_duplicates(create_df(spark, enumerate(map(" ".join, texts))))
    expected = [(n, 0, 2999) if n < 3000 else (n, n, 0) for n in range(6000)]
    assert_same_rows(result_df.select("doc_id", "component_id", "n_links"), expected)
    assert assign_work_units(captured_dfs[0]).isEmpty()


def test_handles_edge_cases_without_broadcasts(spark):
    long_doc = random_words(random.Random(1), 400_000)
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    docs = list(enumerate(texts))
    rows = [*docs, docs[3], docs[5], docs[0], (None, "a b")]
    with without_broadcasts(spark):
        results = near_duplicates(
            with_conflicting_columns(create_df(spark, rows))
        ).collect()
    assert_same_rows(
        [row[:4] for row in results],
        [*brute_force_jaccard_clusters(docs), (None, 1, None, 0)],
    )
    assert {row.doc_id for row in results if row.n_rows == 2} == {0, 3, 5}


def test_keeps_one_row_per_cluster(spark):
    expected = [(1, "a b"), (3, None), (4, ""), (5, "c"), (None, "a b")]
    docs_df = with_conflicting_columns(
        create_df(spark, [*expected, (1, "a b"), (2, "A B"), (2, "A B")])
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_keeps_compared_text_for_duplicate_id(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, 8)) for _ in range(6)]
    duplicate_id_rows = [
        (1, text, {"copy": str(n)}) for text in texts for n in range(3)
    ]
    rows = [*duplicate_id_rows, *((n, text, None) for n, text in enumerate(texts, 2))]
    schema = "doc_id long, text string, notes map<string, string>"
    forward, backward = (
        sorted(drop_near_duplicates(create_df(spark, ordered_rows, schema)).collect())
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert sorted(row.text for row in forward) == sorted(texts)


def test_matches_reference_on_documents_table(spark, medium_lake):
    expected = brute_force_jaccard_clusters(
        table_rows(medium_lake, "documents", "doc_id", "text")
    )
    assert_same_rows(near_copies(spark, medium_lake), expected)
    sizes_by_component = defaultdict(set)
    for _, size, component_id, _ in expected:
        sizes_by_component[component_id].add(size)
    assert any(
        len(distinct_sizes) > 1 for distinct_sizes in sizes_by_component.values()
    )
