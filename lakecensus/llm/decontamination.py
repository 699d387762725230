"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. A document that contains
enough of them must contain one of the window's rarest shingles (its prefix), so only prefixes are
joined. Each match gives a candidate position for the window in the document. Length and positional
filters prune most candidates, and the rest are verified by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    md5,
    size,
    unhex,
    xxhash64,
)

from lakecensus.llm.frames import (
    column,
    filter_by_keys,
    join_narrow,
    pack_columns,
    select_as,
    unpack_columns,
)
from lakecensus.llm.words import (
    ALPHANUMERIC,
    SMALL_BATCH_CONF,
    TokenizedTexts,
    to_list_array,
    hash_shingles,
    iter_chunks,
    split_words,
    expand_counts,
)
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.shipping import ship_library
from lakecensus.sources.workspace import materialize, session_defaults

# Cap the Bloom filter that prunes unrelated shingles before the join at 2**28 bits (32 MB).
_MAX_FILTER_BITS = 28


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 10,
    shingle: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find every occurrence of a window of the ``items`` (``item_id``, ``text``) in the documents.

    Text is split on ASCII punctuation, space and control characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where
    at least ``min_containment`` of its ``shingle``-word shingles appear at the same offsets; 1.0
    requires an exact match. Returns one row per input row: the id, ``n_words``, ``n_hit`` (number
    of words covered by a match), ``hit_spans`` (half-open word ranges), the sorted ``item_ids`` and
    a ``text_hash`` that distinguishes rows with the same id.

    Null text has no words. Duplicate items count once, and an item with a null id still matches but
    is omitted from ``item_ids``. Documents with duplicate or null ids are each evaluated on their
    own text. Extra columns are ignored. Empty ``items`` gives no hits, and empty ``docs`` no rows.
    """
    if not 0 < min_containment <= 1 or min(window, shingle) < 1:
        raise ValueError(
            "containment must be in (0, 1], and window and shingle at least 1"
        )
    ship_library(docs.sparkSession)
    texts = select_as(docs, id=id_column, text=text_column)
    texts = texts.selectExpr(
        "struct(id, xxhash64(text) AS text_hash) AS document", "string(text)"
    )

    item_windows = materialize(_item_windows(items, window, shingle), "item-windows")
    windows = item_windows.drop("item_id").distinct()
    min_matches = greatest(ceil(size("tokens") * min_containment - 1e-9), lit(1)).cast(
        "int"
    )
    windows = materialize(windows.withColumn("needed", min_matches), "windows")
    widths = [row.width for row in windows.select("width").distinct().collect()]

    with session_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        prefixes = materialize(
            _select_prefix_shingles(windows, texts, widths), "prefixes"
        )
        probes = materialize(
            _build_probes(texts, _TokenBloomFilter(prefixes, widths), window), "probes"
        )
    matches = _find_window_matches(
        probes.filter("token IS NOT NULL"), prefixes, windows
    )
    hits = _aggregate_by_document(
        materialize(matches, "occurrences"), item_windows.select("window", "item_id")
    )

    def coalesce_to_empty_array(name: str):
        return coalesce(name, array().cast(hits.schema[name].dataType)).alias(name)

    return (
        probes.filter("token IS NULL")
        .join(hits, "document", "left")
        .select(
            col("document.id").alias(id_column),
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce_to_empty_array("hit_spans"),
            coalesce_to_empty_array("item_ids"),
            "document.text_hash",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Passes ``options`` to ``find_contamination``."""
    contamination = find_contamination(
        docs, items, id_column=id_column, text_column=text_column, **options
    )
    id_hash = xxhash64(column(id_column))
    contaminated_keys = contamination.filter("n_hit > 0").select(
        id_hash.alias("id_hash"), "text_hash"
    )
    packed = pack_columns(
        docs, id_hash=id_hash, text_hash=xxhash64(column(text_column))
    )
    return unpack_columns(filter_by_keys(packed, contaminated_keys, keep=False))


class _TokenBloomFilter:
    """A Bloom filter of bounded size over the ``token`` column of a DataFrame."""

    def __init__(self, tokens: DataFrame, widths: Sequence[int]):
        self._widths = widths
        self._mask = (1 << min(_MAX_FILTER_BITS, tokens.count().bit_length() + 9)) - 1
        bit_positions_sql = f"explode(array(token & {self._mask}, shiftright(token, 32) & {self._mask}))"
        cells = tokens.selectExpr(f"{bit_positions_sql} AS place").groupBy(
            expr("place DIV 64 AS cell")
        )
        cells = cells.agg(
            expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
        ).toArrow()
        bitmap = np.zeros((self._mask + 1) // 64, np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._bitmap = tokens.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width, yield the start indices and hashes of shingles that pass the filter."""
        for width in self._widths:
            tokens = hash_shingles(words.hashes, width).view(np.int64)
            starts = np.flatnonzero(self._is_set(tokens))
            starts = starts[self._is_set(tokens[starts] >> 32)]
            starts = starts[starts + width <= words.bounds[words.owners[starts] + 1]]
            yield starts, tokens[starts]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_positions = hashes & self._mask
        return (
            (self._bitmap.value[bit_positions >> 6] >> (bit_positions & 63)) & 1
        ).astype(bool)


def _tokenize(chunk: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(chunk["text"]), ALPHANUMERIC)


def _item_windows(items: DataFrame, window_size: int, shingle_width: int) -> DataFrame:
    """Return each item's sliding windows with their ``words``, shingle ``tokens`` and ``width``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk)
            length_by_item = np.minimum(words.counts, window_size)
            for width in range(1, shingle_width + 1):
                width_mask = np.minimum(length_by_item, shingle_width) == width
                item_indices, offsets = expand_counts(
                    width_mask * (words.counts - length_by_item + 1)
                )
                starts = words.bounds[item_indices] + offsets
                lengths = length_by_item[item_indices]
                tokens = hash_shingles(words.hashes, width).view(np.int64)
                shingle_counts = lengths - width + 1
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(item_indices),
                        "words": to_list_array(
                            words.strings(_expand_ranges(starts, lengths)), lengths
                        ),
                        "tokens": to_list_array(
                            tokens[_expand_ranges(starts, shingle_counts)],
                            shingle_counts,
                        ),
                        "width": np.full(len(item_indices), width, np.int32),
                    }
                )

    items = items.selectExpr("item_id", "string(text)")
    item_id_ddl = items.drop("text").schema.toDDL()
    schema = f"{item_id_ddl}, words array<string>, tokens array<long>, width int"
    window_hash = unhex(md5(array_join("words", " ")))
    return items.mapInArrow(generate_windows, schema).withColumn("window", window_hash)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    range_indices, offsets = expand_counts(lengths)
    return starts[range_indices] + offsets


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest shingles in the corpus, one more than its allowed mismatches."""
    shingles = windows.selectExpr(
        "window",
        "size(words) AS length",
        "size(tokens) - needed + 1 AS prefix",
        "posexplode(tokens) AS (offset, token)",
    )
    shingle_filter = _TokenBloomFilter(shingles, widths)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for _, tokens in shingle_filter.passing(_tokenize(chunk)):
                tokens, counts = np.unique(tokens, return_counts=True)
                yield pa.record_batch({"token": tokens, "seen": counts})

    token_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, seen long"
    )
    token_counts = token_counts.groupBy("token").agg(F.sum("seen").alias("seen"))
    rarest_sql = "slice(sort_array(collect_list(struct(seen, token, offset))), 1, prefix) AS rarest"
    return (
        join_narrow(shingles, token_counts, ["token"], "left")
        .groupBy("window", "length", "prefix")
        .agg(expr(rarest_sql))
        .select("window", "length", inline("rarest"))
        .drop("seen")
    )


def _build_probes(
    texts: DataFrame, prefix_filter: _TokenBloomFilter, window_size: int
) -> DataFrame:
    """Emit one ``n_words`` row per document and one probe row per candidate prefix shingle.

    Probe rows have the ``token``, its ``position`` and the surrounding words, which begin at
    ``context_start``.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk)
            null_columns = [pa.nulls(len(chunk), pa.int64())] * 3
            null_context = pa.nulls(len(chunk), pa.list_(pa.string()))
            yield pa.record_batch(
                [chunk["document"], words.counts, *null_columns, null_context],
                column_names,
            )
            for shingle_starts, tokens in prefix_filter.passing(words):
                doc_indices = words.owners[shingle_starts]
                doc_starts = words.bounds[doc_indices]
                context_starts = np.maximum(
                    shingle_starts - window_size + 1, doc_starts
                )
                lengths = (
                    np.minimum(
                        shingle_starts + window_size, words.bounds[doc_indices + 1]
                    )
                    - context_starts
                )
                context = to_list_array(
                    words.strings(_expand_ranges(context_starts, lengths)), lengths
                )
                doc_columns = (
                    chunk["document"].take(doc_indices),
                    words.counts[doc_indices],
                )
                position_columns = (
                    shingle_starts - doc_starts,
                    context_starts - doc_starts,
                )
                yield pa.record_batch(
                    [*doc_columns, tokens, *position_columns, context], column_names
                )

    column_names = [
        "document",
        "n_words",
        "token",
        "position",
        "context_start",
        "context",
    ]
    numeric_ddl = ", ".join(f"{name} long" for name in column_names[1:-1])
    document_type = texts.schema["document"].dataType.simpleString()
    return texts.mapInArrow(
        generate_probes,
        f"document {document_type}, {numeric_ddl}, context array<string>",
    )


def _find_window_matches(
    probes: DataFrame, prefixes: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the ``start`` and ``length`` of each verified ``window`` match per ``document``."""
    candidates = (
        join_narrow(probes, prefixes, ["token"])
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .withColumn(
            "seen", expr("slice(context, int(start - context_start) + 1, length)")
        )
        .select("document", "window", "start", "length", "seen")
    )
    shingle_match_sql = "slice(seen, i, width) = slice(words, i, width)"
    containment_sql = f"size(filter(sequence(1, length - width + 1), i -> {shingle_match_sql})) >= needed"
    return (
        join_lookup(candidates, windows.drop("tokens"), ["window"])
        .filter(f"seen = words OR (needed <= length - width AND {containment_sql})")
        .select("document", "window", "start", "length")
    )


def _aggregate_by_document(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Aggregate matches into each document's hit count, hit spans and matching item ids.

    Many items may share a window (e.g. common instructions), and a leaked copy of the benchmark
    repeats it once per item. A window's items are therefore looked up once per document rather
    than once per occurrence.
    """
    doc_windows = matches.select("document", "window").distinct()
    items = join_lookup(doc_windows, item_windows.distinct(), ["window"])
    span_sql = "struct(start, start + length - 1 AS last)"
    hit_positions_sql = "array_sort(array_distinct(flatten(transform(places, p -> sequence(p.start, p.last)))))"
    starts_sql = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    ends_sql = "transform(filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1), word -> word + 1)"
    return (
        matches.unionByName(items, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            expr(f"collect_set({span_sql}) FILTER (WHERE start IS NOT NULL) AS places"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .withColumn("hit", expr(hit_positions_sql))
        .selectExpr(
            "document",
            "item_ids",
            "bigint(size(hit)) AS n_hit",
            f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a AS start, b AS end)) AS hit_spans",
        )
    )
