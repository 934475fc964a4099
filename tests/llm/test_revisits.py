"""WARC round-trip tests, cross-checked with an independent reader. All pages are synthetic."""

import gzip
import hashlib
import uuid
from collections import Counter
from datetime import datetime, timezone

import pytest

from cuverie.functions.warc_records import serialize_record
from cuverie.llm.queries import archive_pages
from cuverie.llm.revisits import deduplicate_archives, read_resolved, write_deduplicated
from cuverie.operators import groups
from tests.llm.corpora import to_multiset

CAPTURES_SCHEMA = "page_id long, url string, payload string"
LONG = "é" * 50
OTHER = "<p>" + "word " * 400_000
SHORT = "x" * 99
PAYLOAD_WITH_EMBEDDED_WARC = (
    "HTTP/1.1 404\r\n\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    * 2
)

# (input row, expected record type, expected refers_to page ID)
EDGE_CASE_CAPTURES = [
    ((5, "https://a.example/5", LONG), "revisit", -3),
    ((-3, "https://a.example/é ", LONG), "response", None),
    ((-3, "https://a.example/é ", LONG), "revisit", -3),
    ((None, None, LONG), "revisit", -3),
    ((6, "", SHORT), "response", None),
    ((7, "u", SHORT), "response", None),
    ((7, "u", SHORT), "response", None),
    ((8, "u", None), "response", None),
    ((9, "u", ""), "response", None),
    ((9, "u", OTHER), "response", None),
    ((2**63 - 1, "u", OTHER), "revisit", 9),
    ((2**63 - 1, "u", OTHER), "revisit", 9),
    ((10, "u", PAYLOAD_WITH_EMBEDDED_WARC), "response", None),
    ((None, None, None), "response", None),
]


def reference_read_records(archive_dir):
    """Yield (headers, block) for each WARC record, using Content-Length to find record boundaries."""
    for file in sorted(archive_dir.glob("*.warc*")):
        data = (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        while data:
            raw_headers, _, data = data.partition(b"\r\n\r\n")
            version, *lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
            yield headers, data[:size]
            data = data[size + 4 :]


@pytest.mark.parametrize("few_revisits", [True, False])
def test_edge_case_rows_round_trip(few_revisits, spark, tmp_path, monkeypatch):
    if not few_revisits:
        monkeypatch.setattr(groups.sparse_lookup, "__defaults__", ("left", 0))
    captures_df = spark.createDataFrame(
        [row for row, _, _ in EDGE_CASE_CAPTURES], CAPTURES_SCHEMA
    )
    conflicting_df = captures_df.selectExpr(
        "*", "1 AS digest", "'mine' AS key", "'soon' AS fetched_at", "2 AS original"
    )
    path = write_deduplicated(
        conflicting_df, str(tmp_path / "archives"), compressed=few_revisits
    )
    columns = (
        "page_id url payload payload_bytes payload_digest record_type refers_to".split()
    )
    expected = [
        (
            page_id,
            url,
            data := (html or "").encode(),
            len(data),
            hashlib.sha256(data).hexdigest(),
            record_type,
            refers_to,
        )
        for (page_id, url, html), record_type, refers_to in EDGE_CASE_CAPTURES
    ]
    assert to_multiset(
        read_resolved(spark, path, payloads=True).select(columns).collect()
    ) == to_multiset(expected)

    records = list(reference_read_records(tmp_path / "archives"))
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(
        {uuid.UUID(record_id.strip("<>")) for record_id in headers_by_id}
    ) == len(records)
    for headers, block in records:
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert (
                original["WARC-Type"] == "response"
                and block.partition(b"\r\n\r\n")[2] == b""
            )
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_heavily_duplicated_payload_is_stored_once(spark, tmp_path):
    payload_expr = f"concat('{LONG}', if(id % 3 = 1, 'hot', string(id))) AS payload"
    captures_df = spark.range(3000).selectExpr(
        "id AS page_id", "'u' AS url", payload_expr
    )
    actual = read_resolved(
        spark, write_deduplicated(captures_df, str(tmp_path / "archives"))
    ).collect()
    assert Counter(row.refers_to for row in actual) == {None: 2001, 1: 999}
    assert (
        sum(
            block.endswith(b"hot")
            for _, block in reference_read_records(tmp_path / "archives")
        )
        == 1
    )


def test_merging_crawls_preserves_timestamps_and_reports_orphan_revisits(
    spark, tmp_path
):
    def make_record(record_type, day, digest, body=""):
        block = f"HTTP/1.1 404 Gone\r\nContent-Type: text/plain\r\n\r\n{body}"
        headers = f"WARC-Type: {record_type}\r\nWARC-Date: 2024-03-0{day}T01:02:03Z\r\nWARC-Payload-Digest: sha1:{digest}"
        return f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode()

    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        make_record("response", 2, "AAA", LONG) + make_record("revisit", 3, "AAA")
    )
    (tmp_path / "in/b.warc").write_bytes(
        make_record("response", 1, "AAA", LONG) + make_record("revisit", 4, "LOST")
    )
    (orphan,) = deduplicate_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    assert (orphan.file_name, orphan.payload_bytes) == ("b.warc", None)
    merged = (
        read_resolved(spark, str(tmp_path / "out"))
        .orderBy("fetched_at")
        .toArrow()
        .to_pylist()
    )
    assert [row["record_type"] for row in merged] == ["response", "revisit", "revisit"]
    assert merged[0]["fetched_at"] == datetime(2024, 3, 1, 1, 2, 3, tzinfo=timezone.utc)
    assert {
        (r["http_status"], r["content_type"], r["payload_bytes"]) for r in merged
    } == {(404, "text/plain", 100)}


def test_empty_input_writes_no_records(spark, tmp_path):
    path = write_deduplicated(
        spark.createDataFrame([], CAPTURES_SCHEMA), str(tmp_path / "archives")
    )
    assert read_resolved(spark, path).collect() == []


def test_query_matches_reference_sql(assert_matches_sql):
    assert assert_matches_sql(archive_pages) == (
        "struct<page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint>"
    )


def test_records_without_digests_are_resolved_by_their_ids_and_payloads(
    spark, tmp_path
):
    def make_record(page_id, record_type, block, **headers):
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:X:{page_id}>",
            "WARC-Target-URI": "http://a.example/WARC/1.1",
        }
        extra_headers = {
            f"WARC-{name.replace('_', '-')}": value for name, value in headers.items()
        }
        return serialize_record(
            (base_headers | extra_headers | {"Page-ID": str(page_id)}).items(), block
        )

    not_modified = b"HTTP/1.1 304 Not Modified\r\n\r\n"
    digest = hashlib.sha256(b"page").hexdigest()
    records = [
        make_record(1, "response", b"HTTP/1.1 200 OK\r\n\r\npage"),
        make_record(2, "revisit", not_modified, Refers_To="<urn:X:1>"),
        make_record(3, "revisit", b"", Payload_Digest=f"SHA256:{digest}"),
        make_record(4, "revisit", not_modified, Refers_To="<urn:X:9>"),
        make_record(5, "revisit", not_modified),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    actual = (
        read_resolved(spark, str(tmp_path), payloads=True)
        .select("page_id", "payload", "refers_to")
        .collect()
    )
    assert sorted(actual) == [
        (1, b"page", None),
        (2, b"page", 1),
        (3, b"page", 1),
        (4, None, None),
        (5, None, None),
    ]
