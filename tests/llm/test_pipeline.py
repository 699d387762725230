"""Test the corpus pipeline on synthetic bad records, edge cases and empty input."""

import random
from collections import Counter

import corpus_pipeline
from lakecensus.sources.workspace import materialize
from tests.llm.corpus import (
    create_df,
    random_words,
    table_rows,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_each_stage_drops_its_bad_rows_and_keeps_clean_rows(spark, medium_lake):
    rng = random.Random(6)
    texts = [" ".join(random_words(rng, 120)) for _ in range(40)]
    clean_rows = [
        (n, text, rng.choice(["a", "b", None])) for n, text in enumerate(texts[:36])
    ]
    clean_rows += [(50, None, "a"), (51, "", None), (None, texts[36], "b")]
    passage = table_rows(medium_lake, "benchmark", "text")[0][0]
    bad_rows_by_stage = {
        "toxicity": [(60, f"idiot trash {texts[37]} scum moron", "a")],
        "near_duplicates": [
            (61, texts[0], "a"),
            (62, texts[1] + " more", "b"),
            clean_rows[2],
        ],
        "decontamination": [(63, f"{texts[38]} {passage}", None)],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))

    columns, before = docs_df.columns, Counter(rows)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, medium_lake), name)
        after = Counter(row[:3] for row in docs_df.collect())
        if name in bad_rows_by_stage:
            assert after == before - Counter(bad_rows_by_stage[name])
        elif name == "mixing":
            assert (
                after != before
                and after.keys() <= before.keys()
                and max(after.values()) <= 3
            )
        else:
            assert after == before
            assert docs_df.select("shard", "slot").distinct().count() == after.total()
        assert name == "sharding" or docs_df.columns == columns
        before = after


def test_handles_empty_corpus(spark, tmp_path):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        sharded_df.columns == ["doc_id", "text", "source", "shard", "slot"]
        and sharded_df.isEmpty()
    )
