"""Test shared shingle counts against Python sets, with both small and very large bucket counts."""

import random
from collections import Counter

import pytest

from lakecensus.llm.shingles import count_shared_shingles, bucket_shingles
from tests.llm.corpus import create_df, random_words
from tests.support import assert_same_rows

TEXT_SCHEMA = "id long, text string"


@pytest.mark.parametrize("total_shingles", [0, 10**7, 10**11])
def test_shared_shingles_are_independent_of_bucket_count(spark, total_shingles):
    rng = random.Random(3)
    footer, *passages = (random_words(rng, 9) for _ in range(40))
    docs = [
        [*rng.choice(passages), *random_words(rng, n % 5), *footer] for n in range(60)
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in docs
    ]
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    expected = [
        sum(doc_freq[shingle] > 1 for shingle in shingles) for shingles in shingle_sets
    ]

    rows = [*enumerate(map(" ".join, docs)), (60, None), (61, ""), (62, "alone")]
    texts_df = create_df(spark, rows, TEXT_SCHEMA).repartition(5)
    assert_same_rows(
        count_shared_shingles(texts_df, 5, total_shingles), enumerate(expected)
    )


def test_merges_batches_for_same_bucket_across_tasks(spark):
    rng = random.Random(4)
    texts_df = create_df(
        spark, [(n, " ".join(random_words(rng, 5004))) for n in range(80)], TEXT_SCHEMA
    )
    batches_df = bucket_shingles(texts_df.repartition(16), 5, buckets=40_000)
    n_shingles, n_batches = batches_df.selectExpr(
        "sum(size(tokens))", "count(*)"
    ).first()
    assert n_shingles == 400_000 and n_batches < 45_000
