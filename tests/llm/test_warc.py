"""Tests for WARC round trips and for reading synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from lakecensus.llm import warc
from lakecensus.llm.queries import warc_round_trip
from lakecensus.llm.warc_format import MalformedRecordError, response_payload
from tests.llm.corpus import create_df, table_rows, with_conflicting_columns
from tests.support import assert_same_rows, without_broadcasts

PAGE_SCHEMA = "page_id long, url string, html binary"
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_index(pages, min_revisit_bytes=0):
    for page_id, payload in pages:
        canonical_id = max(i for i, other in pages if other == payload)
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


def make_warc_record(block, **headers):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}" for name, value in headers.items()
    ]
    lines += ["Content-Type: application/http", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_payloads_segmented_across_archives(spark, tmp_path):
    random_bytes = random.Random(3).randbytes
    nested_warc = make_warc_record(CHUNKED_HEADER + b"0\r\n\r\n", Type="response") * 40
    payloads = [
        None,
        b"",
        b"ab",
        b"ab",
        *[nested_warc] * 3,
        random_bytes(300_000),
        "é😀".encode() * 500,
    ]
    payloads += [random_bytes(size) for size in range(890, 920)]
    urls = None, "http://a.example/\r\nWARC-Type: x"
    pages = [(n, urls[n % 2], payload) for n, payload in enumerate(payloads)]
    rows = [*pages, pages[2], pages[6], (None, None, b"?")]
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    with without_broadcasts(spark):
        size_options = {
            "chunk_bytes": 333,
            "segment_bytes": 1000,
            "archive_bytes": 50_000,
        }
        warc.write_archives(
            pages_df, str(tmp_path), min_revisit_bytes=2, **size_options
        )
        records_df = warc.read_archives(spark, str(tmp_path))
        index = warc.index_pages(records_df).collect()

    expected_pages = [(n, payload or b"") for n, _, payload in pages] + [(None, b"?")]
    assert_same_rows(
        [row[:5] for row in index], expected_index(expected_pages, min_revisit_bytes=2)
    )
    assert max(row.segments for row in index) > 300 and not any(
        row.problem for row in index
    )
    assert {row.payload for row in records_df.collect()} == {
        payload for _, payload in expected_pages
    } | {None}

    archives = [
        path.read_bytes() for path in tmp_path.glob("*.warc.gz") if path.stat().st_size
    ]
    assert len(archives) > 6
    for archive in archives:
        first_member = zlib.decompressobj(wbits=31).decompress(archive)
        header, _, body = first_member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Length: %d" % (len(body) - 4)
        )


def test_reassembles_third_party_segments_and_reports_corruption(spark, tmp_path):
    message = (
        CHUNKED_HEADER
        + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    )

    def make_segments(record_id, total_length=len(message)):
        continuation_headers = {"Type": "continuation", "Segment_Origin_ID": record_id}
        blocks = [message[offset : offset + 8] for offset in range(0, len(message), 8)]
        return [
            make_warc_record(
                blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
            ),
            *(
                make_warc_record(b, **continuation_headers, Segment_Number=n)
                for n, b in enumerate(blocks[1:-1], 2)
            ),
            make_warc_record(
                blocks[-1],
                **continuation_headers,
                Segment_Number=len(blocks),
                Segment_Total_Length=total_length,
            ),
        ]

    raw_records = [
        *make_segments("whole") * 2,
        *make_segments("headless")[1:],
        *make_segments("gap")[::2],
        *make_segments("endless")[:-1],
        *make_segments("short", total_length=999),
        make_warc_record(
            CHUNKED_HEADER + b"5\r\nabc", Type="response", Record_ID="torn"
        ),
        make_warc_record(
            message,
            Type="response",
            Record_ID="altered",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    random.Random(1).shuffle(raw_records)
    (tmp_path / "plain.warc").write_bytes(
        b"".join(raw_records[::2]) + raw_records[0][:-9]
    )
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(b"".join(raw_records[1::2]))
    )

    records_by_id = {
        row.record_id: row for row in warc.read_archives(spark, str(tmp_path)).collect()
    }
    assert records_by_id.pop("whole")[-2:] == (None, b"abc0123456789")
    expected_errors = {
        "headless": "missing",
        "gap": "missing",
        "endless": "last segment",
        "short": "total length",
        "torn": "framing",
        "altered": "digest",
        None: "plain.warc",
    }
    assert records_by_id.keys() == expected_errors.keys()
    assert all(
        expected_errors[record_id] in row.problem and row.payload is None
        for record_id, row in records_by_id.items()
    )


def test_deduplicates_segments_before_reassembly(spark, tmp_path, monkeypatch):
    payload = random.Random(5).randbytes(3000)
    pages_df = create_df(spark, [(1, None, payload)] * 2000, PAGE_SCHEMA)
    warc.write_archives(
        pages_df, str(tmp_path), segment_bytes=1000, archive_bytes=500_000
    )

    input_dfs, original_map_rows = [], warc._map_rows
    monkeypatch.setattr(
        warc,
        "_map_rows",
        lambda df, *args: input_dfs.append(df) or original_map_rows(df, *args),
    )
    assert [
        row.payload for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == [payload]
    (grouped_segments_df,) = (df for df in input_dfs if "records" in df.columns)
    assert [len(row.records) for row in grouped_segments_df.collect()] == [4]


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"-1\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        response_payload(CHUNKED_HEADER + body)


def test_empty_input(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_round_trip(spark, str(tmp_path)).isEmpty()


def test_round_trip_on_pages_table(spark, medium_lake):
    pages = [
        (i, html.encode())
        for i, html in table_rows(medium_lake, "pages", "page_id", "html")
    ]
    index = warc_round_trip(spark, medium_lake).collect()
    assert_same_rows([row[:5] for row in index], expected_index(pages))
    assert any(row.segments > 1 for row in index)
