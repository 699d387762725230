"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

from lakecensus.llm.exact_dedup import find_exact_duplicates
from lakecensus.llm.queries import exact_copies
from tests.llm.corpus import create_df, table_rows, with_conflicting_columns
from tests.support import assert_same_rows, without_broadcasts


def brute_force_exact_dedup(docs):
    ids_by_text = defaultdict(set)
    for doc_id, text in docs:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = min(ids - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


def test_handles_edge_cases_without_broadcasts(spark):
    long_text = "word " * 500_000
    texts = [
        None,
        "",
        " ",
        "\n\t",
        "a b",
        "a\x0b\x0c\rb",
        "a\nb",
        "a b",
        "a b ",
        "A b",
        "é",
        "ee",
    ]
    docs = list(
        enumerate(
            [*texts, long_text + "x", long_text + "y", long_text + " x"], start=-3
        )
    )
    docs += [docs[4], docs[9], (None, "a b"), (None, "nameless")]
    with without_broadcasts(spark):
        result_df = find_exact_duplicates(
            with_conflicting_columns(create_df(spark, docs))
        ).drop("sha256")
        assert_same_rows(result_df, [row[:4] for row in brute_force_exact_dedup(docs)])


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    docs_df = create_df(spark, enumerate(["abcd", "abce", "xbcd", "abcde"]))
    hashed_df = find_exact_duplicates(docs_df, prefix_chars=3).filter(
        "sha256 IS NOT NULL"
    )
    assert_same_rows(hashed_df.select("doc_id", "kept"), [(0, True), (1, True)])


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_df(spark, [])).isEmpty()


def test_matches_reference_on_documents_table(spark, medium_lake):
    docs = table_rows(medium_lake, "documents", "doc_id", "text")
    assert_same_rows(exact_copies(spark, medium_lake), brute_force_exact_dedup(docs))


def test_texts_with_same_id_are_fingerprinted_separately(spark, tmp_path):
    docs = [
        (1, "a"),
        (1, "bb"),
        (2, "ccc"),
        (2, "dddd"),
        (3, "ccc"),
        (3, "ccc"),
        (4, None),
    ]
    docs += [(None, "eeeee"), (None, "ffffff")]
    create_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(exact_copies(spark, str(tmp_path)), brute_force_exact_dedup(docs))
