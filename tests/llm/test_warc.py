import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_matches_sql,
    collect_by_id,
    edge_case_texts,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tickwarden.llm.queries import archive_round_trip
from tickwarden.llm.warc import (
    HTTP_HEADERS,
    ArchiveSettings,
    build_capture_index,
    read_warc,
    write_warc,
)
from tickwarden.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
    segment_record,
)

PAGE_SCHEMA = "page_id long, url string, html string"
BINARY_PAYLOAD = bytes(range(256)) * 2

# Synthetic page whose content mimics HTTP chunk framing and WARC record headers.
WARC_LIKE_PAYLOAD = (
    "0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 30
)


def make_segmented_records(name: str) -> list[bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "Content-Type": "application/http; msgtype=response",
    }
    return list(
        segment_record(fields, HTTP_HEADERS + encode_chunked(BINARY_PAYLOAD, 100), 50)
    )


@settings(deadline=None)
@given(st.binary(max_size=300), st.integers(1, 40))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        extract_http_payload(HTTP_HEADERS + encode_chunked(payload, chunk_bytes))
        == payload
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n1\r\n", b"1\r\n"),
        (
            HTTP_HEADERS + b"A;note=1\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n",
            b"0123456789",
        ),
        (HTTP_HEADERS + b"5\r\nabc", None),
        (HTTP_HEADERS + b"2\r\nabc\r\n0\r\n\r\n", None),
        (HTTP_HEADERS + b"3\r\nabc\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_extract_http_payload(message, payload):
    assert extract_http_payload(message) == payload


def test_unfolds_multiline_header_fields():
    header = (
        b"WARC/1.0\r\nwarc-TYPE:resource\r\nNote: a\r\n b\r\nContent-Length: 1\r\n\r\n"
    )
    archive = header + b"x\r\n\r\n"
    fields = {"warc-type": "resource", "note": "a b", "content-length": "1"}
    assert list(parse_records(archive)) == [(fields, b"x")]


def test_edge_case_pages_round_trip(spark, tmp_path):
    htmls = [*edge_case_texts(), *[WARC_LIKE_PAYLOAD] * 10, *["x" * 999, "é" * 500] * 2]
    urls = [None, "", "https://example.org/ü x\r\nWARC-Type: revisit"]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)]
    pages_df = with_duplicate_and_null_ids(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        ArchiveSettings(segment_bytes=301, chunk_bytes=77),
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    records = collect_by_id(records_df, "page_id")
    index = collect_by_id(build_capture_index(records_df), "page_id")

    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in enumerate(payloads)
        if len(payload) >= 1000
    }
    assert len(index) == len(payloads)
    for page_id, payload in enumerate(payloads):
        response_page_id = last_id_by_payload.get(payload, page_id)
        type_and_reference = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        assert index[page_id][1:] == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
            None,
        )
        assert records[page_id].payload == (
            payload if response_page_id == page_id else None
        )

    decompressed = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    ]
    assert all(
        archive.startswith(b"WARC/1.1\r\n") for archive in decompressed if archive
    )
    assert (
        sum(archive.count(b"WARC-Type: continuation") for archive in decompressed) > 500
    )


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    # Every record except "whole" is deliberately corrupted in a different way.
    complete = make_segmented_records("whole")
    with_gap = make_segmented_records("gap")
    wrong_length = make_segmented_records("short")
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    segments = [*complete, complete[3], *with_gap[:2], *with_gap[3:], *wrong_length]
    segments += [
        *make_segmented_records("open")[:-1],
        *make_segmented_records("headless")[1:],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(segments[::-2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[-2::-2])))
    unframed_fields = {
        "WARC-Record-ID": "<urn:unframed>",
        "Content-Type": "application/http",
    }
    truncated = serialize_record({"WARC-Record-ID": "<urn:cut>"}, BINARY_PAYLOAD)[:-20]
    (tmp_path / "c.warc").write_bytes(
        serialize_record(unframed_fields, HTTP_HEADERS + b"zz") + truncated
    )

    records = collect_by_id(read_warc(spark, str(tmp_path)), "record_id")
    assert {
        record_id[5:-1]: (row.payload, row.fault) for record_id, row in records.items()
    } == {
        "whole": (BINARY_PAYLOAD, None),
        "gap": (None, "segments out of sequence"),
        "headless": (None, "segments out of sequence"),
        "open": (None, "last segment missing"),
        "short": (None, "wrong total length"),
        "unframed": (None, "broken HTTP framing"),
        "cut": (None, "damaged archive"),
    }


def test_empty_table_round_trip(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert build_capture_index(read_warc(spark, str(tmp_path / "out"))).isEmpty()


def test_archive_round_trip_query_matches_sql(spark, sample_dir):
    assert_matches_sql(archive_round_trip, spark, sample_dir)
