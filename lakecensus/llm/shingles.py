"""Compute document shingle sets, their sizes, and shared-shingle counts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from lakecensus.llm.words import (
    NOT_WHITESPACE,
    to_list_array,
    hash_shingles,
    iter_chunks,
    split_words,
    expand_counts,
    is_run_start,
)
from lakecensus.operators.sizes import shuffle_partitions

# Approximate upper limit on the number of shingles a task sorts at a time.
_SHINGLES_PER_BUCKET = 1_000_000
# Up to this many buckets, a chunk of texts still yields about ten shingles per bucket.
_MAX_DIRECT_BUCKETS = 30_000
_PACKED_BUCKET_SCHEMA = (
    "bucket long, tokens array<{token}>, holders array<long>, settled array<long>"
)


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the ``size`` and ``digest`` of its shingle set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, sizes = _distinct_shingle_hashes(chunk["text"], width)
            shingle_sets = np.split(tokens, np.cumsum(sizes)[:-1])
            digests = pa.array(
                [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in shingle_sets
                ]
            )
            summary = chunk.drop_columns("text").append_column("size", pa.array(sizes))
            yield summary.append_column("digest", digests)

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        summarize_batches, f"{passthrough_ddl}, size long, digest binary"
    )


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``id`` with ``tokens``, the 64-bit hashes of the distinct shingles in its ``text``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, sizes = _distinct_shingle_hashes(chunk["text"], width)
            tokens = to_list_array(tokens.view(np.int64), sizes)
            yield pa.record_batch({"id": chunk["id"], "tokens": tokens})

    return texts.select("id", "text").mapInArrow(
        shingle_batches, "id long, tokens array<long>"
    )


def count_shared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``shared`` per ``id``, an upper bound on how many of its shingles occur in other rows.

    This shuffles all shingles, so each is packed into 32 hash bits, with the remaining bits
    selecting its bucket. Hash collisions only loosen the bound. A chunk emits each shingle at most
    twice, which is enough to mark it as shared. The ids of any further documents containing it go
    into ``settled`` and are spread across buckets, so even a shingle in every document causes no skew.
    """

    def find_shared_shingle_ids(bucket: pa.Table) -> pa.Table:
        tokens, doc_ids, known_shared_ids = _unpack_buckets(bucket)
        order = np.argsort(tokens)
        is_first = is_run_start(tokens[order])
        is_unique = is_first & np.append(is_first[1:], True)
        return pa.table(
            {"id": np.concatenate([doc_ids[order[~is_unique]], known_shared_ids])}
        )

    buckets = max(1, math.ceil(total_shingles / _SHINGLES_PER_BUCKET))
    shared = (
        bucket_shingles(texts, width, buckets)
        .groupBy("bucket")
        .applyInArrow(find_shared_shingle_ids, "id long")
    )
    return shared.groupBy("id").agg(count("*").alias("shared"))


def bucket_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Pack shingles by ``bucket`` into ``tokens``, their document ids (``holders``) and ``settled`` ids.

    With too many buckets, a chunk of texts would emit packed rows of a single shingle each. In that
    case shingles are first shuffled into sqrt(``buckets``) intermediate buckets and then repacked.
    All input is sorted so that a retried task produces identical output.
    """
    is_direct = buckets <= _MAX_DIRECT_BUCKETS
    initial_buckets = buckets if is_direct else math.isqrt(buckets)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, sizes = _distinct_shingle_hashes(chunk["text"], width)
            doc_ids = np.repeat(chunk["id"].to_numpy(), sizes)
            yield _pack_buckets(
                tokens,
                doc_ids,
                doc_ids[:0],
                initial_buckets,
                np.int32 if is_direct else np.int64,
            )

    def repack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, doc_ids, known_shared_ids in map(_unpack_buckets, batches):
            yield _pack_buckets(
                tokens.view(np.uint64), doc_ids, known_shared_ids, buckets, np.int32
            )

    texts = texts.select("id", "text").sortWithinPartitions("id")
    if is_direct:
        return texts.mapInArrow(pack_batches, _PACKED_BUCKET_SCHEMA.format(token="int"))
    salt = pmod(
        xxhash64("holders"),
        lit(math.ceil(4 * shuffle_partitions(texts) / initial_buckets)),
    )
    return (
        texts.mapInArrow(pack_batches, _PACKED_BUCKET_SCHEMA.format(token="long"))
        .repartition("bucket", salt)
        .sortWithinPartitions("bucket", "tokens", "holders", "settled")
        .mapInArrow(repack_batches, _PACKED_BUCKET_SCHEMA.format(token="int"))
    )


def _pack_buckets(
    tokens: np.ndarray,
    doc_ids: np.ndarray,
    known_shared_ids: np.ndarray,
    buckets: int,
    token_type: type,
) -> pa.RecordBatch:
    """Pack the 64-bit ``tokens`` into one row per non-empty bucket."""
    # Use a stable sort: the faster default orders ties differently on different CPUs.
    order = np.argsort(tokens, kind="stable")
    tokens, doc_ids = tokens[order], doc_ids[order]
    keep = np.ones(len(tokens), bool)
    keep[2:] = tokens[2:] != tokens[:-2]
    tokens, doc_ids, known_shared_ids = (
        tokens[keep],
        doc_ids[keep],
        np.append(known_shared_ids, doc_ids[~keep]),
    )

    bucket_ids = ((tokens >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    bucket_starts = np.flatnonzero(is_run_start(bucket_ids))
    token_counts = np.diff(bucket_starts, append=len(tokens))
    known_shared_counts = np.diff(
        np.linspace(0, len(known_shared_ids), len(bucket_starts) + 1).astype(np.int64)
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].view(np.int64),
            "tokens": to_list_array(tokens.astype(token_type), token_counts),
            "holders": to_list_array(doc_ids, token_counts),
            "settled": to_list_array(known_shared_ids, known_shared_counts),
        }
    )


def _unpack_buckets(parcels: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        pc.list_flatten(parcels[name]).to_numpy()
        for name in ("tokens", "holders", "settled")
    ]


def _distinct_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    # Zero-pad each text so that shingles never span texts and a short text still yields one shingle.
    padding = width - 1
    padded_hashes = np.zeros(len(words.hashes) + padding * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.hashes)) + padding * words.owners] = words.hashes
    counts = np.maximum(words.counts - padding, words.counts > 0)
    text_idx, offsets = expand_counts(counts)
    tokens = hash_shingles(padded_hashes, width)[
        words.bounds[text_idx] + padding * text_idx + offsets
    ]

    for text_tokens in np.split(tokens, np.cumsum(counts)[:-1]):
        text_tokens.sort()
    is_first = is_run_start(tokens) | (offsets == 0)
    return tokens[is_first], np.bincount(text_idx[is_first], minlength=len(texts))
