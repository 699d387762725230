"""Shuffle-free text scoring with a model small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from lakecensus.llm.frames import column, pack_columns, unpack_columns
from lakecensus.llm.words import iter_chunks
from lakecensus.sources.shipping import ship_library


def score_texts(
    docs: DataFrame,
    text_column: str,
    model: Callable[[pa.Array], Sequence[pa.Array]],
    **schema: str,
) -> DataFrame:
    """Add the outputs of ``model`` to every row, using the names and SQL types in ``schema``.

    The model is broadcast once per executor, and only the text column is passed to Python.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(", ".join(f"{name} {sql_type}" for name, sql_type in schema.items()))
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        outputs = (broadcast_model.value(chunk["text"]) for chunk in chunks)
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, list(schema)) for arrays in outputs]
        )

    # Mark as nondeterministic so Spark does not inline the UDF into filters and score texts twice.
    score_udf = score.asNondeterministic()
    scored = pack_columns(docs, scores=score_udf(make_valid_utf8(column(text_column))))
    return unpack_columns(scored, **{name: col("scores")[name] for name in schema})
