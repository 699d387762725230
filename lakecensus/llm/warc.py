"""Write WARC archives with revisit and segmented records, and read back complete payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakecensus.llm.frames import column, join_narrow
from lakecensus.llm.warc_format import (
    MalformedRecordError,
    format_record,
    format_response,
    parse_records,
    response_payload,
)
from lakecensus.sources import files
from lakecensus.sources.shipping import ship_library
from lakecensus.sources.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_MAX_RECORD_BYTES = 1 << 24

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "segments": pa.int32(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
        "payload": pa.binary(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"origin": pa.string(), "number": pa.string(), "record": pa.binary()}
)
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = 4096,
    segment_bytes: int = 8192,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per page as gzipped WARC 1.1 to ``path``, a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. Payloads over ``chunk_bytes`` use chunked
    transfer encoding. Blocks over ``segment_bytes`` are split into continuation records, which may
    span archives. Each record is a separate gzip member, and an archive holds at most
    ``archive_bytes`` of blocks.

    A null payload is written as empty, and the header for a null id or URL is omitted. Duplicate rows
    produce duplicate records. Extra columns are ignored, and empty input produces an empty archive.
    """
    if not 0 < segment_bytes <= _MAX_RECORD_BYTES // 2 or chunk_bytes < 1:
        raise ValueError(
            "segments must hold from 1 byte to 8 MB, and chunks at least 1 byte"
        )
    spark = pages.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    ship_library(spark)
    payload = coalesce(column(payload_column).cast("binary"), lit(b""))
    hashed_pages = pages.select(
        column(id_column).cast("bigint").alias("id"),
        column(url_column).cast("string").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    duplicates = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = duplicates.agg(
        F.max("id").alias("owner"), count("*").alias("n")
    ).where("n > 1")
    is_revisit = ~coalesce("owner", "id").eqNullSafe(col("id"))
    records = join_narrow(hashed_pages, duplicates, ["content"], "left").select(
        _record_id("id").alias("record_id"),
        when(is_revisit, _record_id("owner")).alias("refers_to"),
        "id",
        "url",
        "payload",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_gzip_members(rows: Iterable[tuple]) -> Iterator[tuple[bytes]]:
        for record_id, refers_to, page_id, url, body in rows:
            headers = {
                "WARC-Type": "revisit" if refers_to else "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": f"sha1:{_digest(body)}",
                "WARC-Refers-To": refers_to,
                "WARC-Profile": refers_to and _REVISIT_PROFILE,
                "Content-Type": (
                    None if refers_to else "application/http; msgtype=response"
                ),
            }
            block = (
                b"" if refers_to else format_response(body, content_type, chunk_bytes)
            )
            for record in _segment_record(headers, block, segment_bytes):
                yield (_truncated_gzip_member(record),)

    encoded = _map_rows(records, encode_gzip_members, _MEMBER_SCHEMA)
    # Spark's text sink writes these bytes unchanged, works on any file system and commits once per task.
    writer = encoded.selectExpr("string(member)").write.mode("append")
    writer = writer.option("maxRecordsPerFile", max(1, archive_bytes // segment_bytes))
    writer.text(path, compression="none", lineSep="\0")
    for name in files.list_names(spark, path):
        files.move(
            spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, returning one row per logical record.

    Segments are grouped by origin id across files, ordered by number and validated against the
    declared total length. Only segments are shuffled. ``payload`` is the HTTP body with transfer
    encoding removed, or the whole block for other records, and ``payload_digest`` is its base32
    SHA-1. Both are null for revisits; see ``index_pages``.

    Corrupt input does not fail the job. Missing or conflicting segments, a length or digest mismatch,
    malformed framing and truncated archives each yield a row with ``problem`` set and no payload.
    Identical segments are deduplicated. Each task loads one archive at a time, of at most 2 GB.
    """
    ship_library(spark)
    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    archives = archives.select("path", "content")
    # Use collect_set so that heavily duplicated segments are deduplicated before the shuffle.
    sorted_segments_sql = "sort_array(collect_set(struct(try_cast(number AS INT), string(record) AS record)))"
    sorted_segments_sql = (
        f"CAST({sorted_segments_sql}.record AS ARRAY<BINARY>) AS records"
    )
    chains = (
        _map_rows(archives, _iter_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(expr(sorted_segments_sql))
    )
    reassembled = _map_rows(chains, partial(map, _reassemble_segments), _RECORD_SCHEMA)
    return _map_rows(archives, _iter_unsegmented_records, _RECORD_SCHEMA).unionByName(
        reassembled
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the distinct responses and revisits in ``records`` with their payload size and digest.

    A revisit takes ``payload_bytes`` and ``payload_digest`` from the original response, and that
    page's id as ``refers_to``. These are null if the response is missing or corrupt.
    """
    pages = records.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(page_id AS BIGINT) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "unhex(md5(coalesce(refers_to, record_id))) AS response",
        "segments",
        "problem",
    )
    pages = materialize(pages.distinct(), "page-index")
    revisited_keys = (
        pages.where("record_type = 'revisit'").select("response").distinct()
    )
    originals = pages.where("record_type = 'response'").join(revisited_keys, "response")
    originals = originals.groupBy("response").agg(
        F.max(struct("payload_bytes", "payload_digest", "page_id")).alias("original")
    )
    return join_narrow(pages, originals, ["response"], "left").selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "segments",
        "problem",
    )


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so revisits can reference their response and retries are deterministic."""
    hex_digest = md5(concat_ws(" ", id_column, "content"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _segment_record(headers: dict, block: bytes, size: int) -> Iterator[bytes]:
    """Yield a single record, or a first segment and continuations if the block exceeds ``size``."""
    if len(block) <= size:
        yield format_record(headers, block)
        return
    yield format_record(headers | {"WARC-Segment-Number": 1}, block[:size])
    origin_id = headers["WARC-Record-ID"]
    for number, start in enumerate(range(size, len(block), size), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{origin_id}#{number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + size])


def _truncated_gzip_member(record: bytes) -> bytes:
    """Return a gzip member without its last byte, which the text sink restores as the line separator.

    That is the most significant byte of the uncompressed length, so it is zero below 16 MB.
    """
    if len(record) >= _MAX_RECORD_BYTES:
        raise ValueError("the headers of a record exceed 8 MB")
    return gzip.compress(record, compresslevel=1, mtime=0)[:-1]


def _iter_raw_records(
    archives: Iterable[tuple],
) -> Iterator[tuple[dict, bytes, str | None]]:
    """Yield each stored record's headers and block, and an error entry if an archive becomes unreadable."""
    for path, content in archives:
        stream = io.BytesIO(content)
        if content.startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
        try:
            for headers, block in parse_records(stream):
                yield headers, block, None
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {}, b"", f"{path} is unreadable from here on: {error}"


def _iter_unsegmented_records(archives: Iterable[tuple]) -> Iterator[tuple]:
    for headers, block, problem in _iter_raw_records(archives):
        if "warc-segment-number" not in headers:
            yield _decode_record(headers, block, 1, problem)


def _iter_segments(archives: Iterable[tuple]) -> Iterator[tuple]:
    for headers, block, _ in _iter_raw_records(archives):
        if "warc-segment-number" in headers:
            origin_id = headers.get("warc-segment-origin-id") or headers.get(
                "warc-record-id"
            )
            del headers["content-length"]
            record = format_record(headers, block)
            yield origin_id or _digest(record), headers["warc-segment-number"], record


def _reassemble_segments(chain: tuple[str, Sequence[bytes]]) -> tuple:
    origin_id, records = chain
    segment_headers, blocks = zip(*parse_records(io.BytesIO(b"".join(records))))
    block, problem = b"".join(blocks), None
    if any(
        headers["warc-segment-number"].lstrip("0") != str(n)
        for n, headers in enumerate(segment_headers, 1)
    ):
        problem = "segments are missing or in conflict"
    elif "warc-segment-total-length" not in segment_headers[-1]:
        problem = "the last segment is missing"
    elif segment_headers[-1]["warc-segment-total-length"] != str(len(block)):
        problem = "the segments do not have the declared total length"
    return _decode_record(
        segment_headers[0] | {"warc-record-id": origin_id}, block, len(blocks), problem
    )


def _decode_record(
    headers: dict, block: bytes, segments: int, problem: str | None
) -> tuple:
    """Convert a logical record to a row matching ``_RECORD_SCHEMA``."""
    payload = digest = None
    if not problem and headers.get("warc-type") != "revisit":
        try:
            payload, digest = _extract_verified_payload(headers, block)
        except MalformedRecordError as error:
            problem = str(error)
    header_names = "record-id", "type", "target-uri", "date", "page-id", "refers-to"
    return (
        *(headers.get(f"warc-{name}") for name in header_names),
        segments,
        digest,
        problem,
        payload,
    )


def _extract_verified_payload(headers: dict, block: bytes) -> tuple[bytes, str]:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = response_payload(block) if is_http else block
    digest = _digest(payload)
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(declared_digest) == len(digest)
        and declared_digest != digest
    ):
        # Some crawlers compute the digest over the raw HTTP body, including chunk sizes.
        if declared_digest != _digest(block.partition(b"\r\n\r\n")[2]):
            raise MalformedRecordError("the payload does not have the declared digest")
    return payload, digest


def _map_rows(
    df: DataFrame,
    convert: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through ``convert``, using Arrow batches for input and output."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(convert(_iter_rows(batches)), schema)

    return df.mapInArrow(convert_batches, from_arrow_schema(schema))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches, estimating row size from the trailing binary field."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1] or b"") + 512
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
