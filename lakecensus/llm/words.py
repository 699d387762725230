"""Vectorized tokenization and 64-bit word hashing of text batches with NumPy. Runs on executors."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of roughly this size to bound memory usage per task.
CHUNK_BYTES = 1 << 21
# Spark's 64 MB batches would be buffered off-heap in both the JVM and Python, only to be split up.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "7m"}

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(characters: str, *, non_ascii: bool = False) -> bytes:
    """Build a byte lookup table that maps the given ASCII characters to 1 and the rest to 0.

    If ``non_ascii`` is set, all non-ASCII bytes also map to 1.
    """
    return bytes(
        chr(byte) in characters if byte < 128 else non_ascii for byte in range(256)
    )


NOT_WHITESPACE = bytes(1 - flag for flag in byte_class(string.whitespace))
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, non_ascii=True)
_LETTERS = byte_class(string.ascii_letters, non_ascii=True)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with roughly ``CHUNK_BYTES`` of ``text`` each, split on row boundaries."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(chunk_ids)), len(chunk_ids)]
        ):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, with words stored as byte ranges in the space-padded ``data`` buffer."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word index boundaries: text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        edges = np.column_stack([self.starts, self.ends]).ravel()
        offsets = pa.py_buffer(np.append(edges, len(self.data)).astype(np.int32))
        words_and_gaps = pa.StringArray.from_buffers(
            len(edges), offsets, pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * indices)


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Tokenize texts into runs of bytes matching a ``byte_class``. Null texts produce no words."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, content = delimited.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(delimited) + 1)
    # Trailing padding lets the hash function read eight bytes from any offset in the text.
    data = b"".join([b" ", content[: offsets[-1]], b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return TokenizedTexts(
        np.frombuffer(data, np.uint8),
        offsets + 1,
        edges[::2].copy(),
        edges[1::2].copy(),
    )


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of Unicode letters and combining marks."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return split_words(pc.utf8_lower(cleaned_texts), _LETTERS)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range in eight-byte blocks."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER

    multi_block_idx = np.flatnonzero(lengths > 8)
    idx, block_idx = expand_counts((lengths[multi_block_idx] - 1) // 8)
    idx = multi_block_idx[idx]
    offset = 8 * block_idx + 8
    tail = (
        blocks[starts[idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
    )
    np.add.at(
        hashes,
        idx,
        _splitmix64_finalize(tail + offset.astype(np.uint64) * _HASH_MULTIPLIER),
    )
    return _splitmix64_finalize(hashes)


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, zero-padding the end."""
    padded = np.append(hashes, np.zeros(width - 1, np.uint64))
    shingles = hashes.copy()
    for offset in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[offset : offset + len(hashes)]
    return _splitmix64_finalize(shingles)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and zero-based offsets in each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
