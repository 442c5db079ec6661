"""Test WARC round trips, raw archive contents, and assembly of transactions as other crawlers link them."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re

import pytest

from skyledger.llm import queries, warc, warc_format
from tests.builders import sorted_rows
from tests.llm.builders import table

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime.datetime(2025, 3, 1, 12, tzinfo=datetime.UTC)
# Synthetic payload that mimics record boundaries and headers; the reader must not parse it as a record.
EMBEDDED_WARC_HEADER = "é𝒪\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def collect_captures(spark, archive_dir) -> list:
    captures_df = warc.assemble_captures(warc.read_records(spark, str(archive_dir)))
    page_id, original_page_id = (
        warc.get_metadata_field(name, "page-id").cast("long")
        for name in ("metadata", "original.metadata")
    )
    return (
        captures_df.withColumns({"page_id": page_id, "first": original_page_id})
        .orderBy("page_id", "record_id")
        .collect()
    )


def test_edge_case_pages_round_trip_with_payloads(cluster_like, tmp_path):
    large_html = "<p>large</p>" * 1_500_000
    pages = [
        (None, "http://a.example/nameless", EMBEDDED_WARC_HEADER),
        (1, "http://a.example/x?y=1#top", EMBEDDED_WARC_HEADER),
        (2, None, None),
        (3, "http://a.example/a b\r\nWARC-Type: forged", ""),
        (4, "http://b.example", EMBEDDED_WARC_HEADER),
        (4, "http://b.example", EMBEDDED_WARC_HEADER),
        (5, "http://b.example/large", large_html),
    ]
    warc.write_archives(
        table(cluster_like, pages, PAGES_SCHEMA), str(tmp_path / "out"), NOON
    )
    captures = collect_captures(cluster_like, tmp_path / "out")
    assert [(row.page_id, row.record_type, row.first) for row in captures] == [
        *[
            (None, "revisit", 1),
            (1, "response", None),
            (2, "response", None),
            (3, "revisit", 2),
        ],
        *[(4, "revisit", 1), (4, "revisit", 1), (5, "response", None)],
    ]
    for row, (_, _, html) in zip(captures, pages):
        assert (
            row.response.payload == (html or "").encode() and row.response.status == 200
        )
        assert (row.response.payload_bytes, row.response.payload_digest) == (
            len(row.response.payload),
            digest(html),
        )
    assert [row.url for row in captures[2:4]] == [
        warc.PLACEHOLDER_URL,
        "http://a.example/a%20b%0D%0AWARC-Type:%20forged",
    ]
    assert captures[1].request.first_line == "GET /x?y=1 HTTP/1.1"

    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert len(re.findall(rb"WARC/1.1\r\nWARC-Type: ", decompressed)) == 3 * len(pages)
    assert decompressed.count(
        EMBEDDED_WARC_HEADER.encode()
    ) == 1 and decompressed.count(b"WARC-Date: 2025-03-01T12:00:00Z") == 3 * len(pages)


def test_small_payloads_are_not_deduplicated_and_output_is_never_overwritten(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [
            (page_id, "u", html)
            for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
        ],
        PAGES_SCHEMA,
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), NOON, min_revisit_bytes=4)
    assert [row.first for row in collect_captures(spark, tmp_path / "out")] == [
        None,
        None,
        None,
        2,
    ]
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(pages_df, str(tmp_path / "out"), NOON)


def make_warc_record(
    record_type: str, record_id: str, block: bytes = b"", *extra_headers: str
) -> bytes:
    content_type = (
        "application/warc-fields"
        if record_type in ("metadata", "warcinfo")
        else "application/http"
    )
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        f"Content-Type: {content_type}",
        *extra_headers,
    ]
    return (
        "\r\n".join([*header_lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_assembles_transactions_across_files_in_either_link_direction(spark, tmp_path):
    chunked_response = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n"
    first_file_records = [
        make_warc_record("warcinfo", "info", b"software: none\r\n"),
        make_warc_record("request", "ask-a", b"GET /a HTTP/1.1\r\n\r\n"),
        make_warc_record("response", "b", chunked_response),
        make_warc_record(
            "metadata", "note-b", b"via: b\r\n", "WARC-Concurrent-To: <ask-b>"
        ),
        make_warc_record(
            "metadata",
            "both",
            b"via: both\r\n",
            "WARC-Concurrent-To: <a>",
            "WARC-Concurrent-To: <b>",
        ),
        make_warc_record(
            "request",
            "orphan",
            b"GET /lost HTTP/1.1\r\n\r\n",
            "WARC-Concurrent-To: <lost>",
        ),
    ]
    second_file_records = [
        make_warc_record(
            "response",
            "a",
            b"HTTP/1.1 200 OK\r\n\r\nbody",
            "WARC-Concurrent-To: <ask-a>",
        ),
        make_warc_record(
            "request", "ask-b", b"GET /b HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <b>"
        ),
        make_warc_record(
            "revisit",
            "c",
            b"",
            "WARC-Refers-To: <elsewhere>",
            "WARC-Payload-Digest: sha1:DECLARED",
        ),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    a, b, c = collect_captures(spark, tmp_path)
    assert (a.request.record_id, [record.record_id for record in a.metadata]) == (
        "<ask-a>",
        ["<both>"],
    )
    assert (b.request.record_id, [record.record_id for record in b.metadata]) == (
        "<ask-b>",
        ["<both>", "<note-b>"],
    )
    assert (a.response.payload, b.response.payload, b.response.status) == (
        b"body",
        b"abc",
        404,
    )
    assert (c.request, c.metadata, c.original, c.response.payload_digest) == (
        None,
        [],
        None,
        "DECLARED",
    )


# Base record for the deliberately corrupted archives below.
VALID_RECORD = make_warc_record("response", "a", b"x" * 99)


@pytest.mark.parametrize(
    "archive",
    [
        VALID_RECORD[:-20],
        VALID_RECORD[:30],
        gzip.compress(VALID_RECORD)[:-3],
        b"\x1f\x8bjunk",
        b"a\r\n\r\n",
    ],
)
def test_corrupt_archive_raises_value_error(archive):
    with pytest.raises(ValueError):
        list(warc_format.iter_records(archive))


def test_archived_captures_reports_size_and_digest_of_assembled_payloads(
    spark, tmp_path, monkeypatch
):
    original_assemble = warc.assemble_captures
    assembled_dfs = []

    def assemble_spy(records):
        assembled_dfs.append(original_assemble(records))
        return assembled_dfs[0]

    monkeypatch.setattr(warc, "assemble_captures", assemble_spy)
    table(
        spark, [(1, "u", "abc"), (2, "v", "abc"), (3, "w", "")], PAGES_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    actual = sorted_rows(
        queries.archived_captures(spark, tmp_path),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [(1, 3, digest("abc")), (2, 3, digest("abc")), (3, 0, digest(""))]
    assert [
        row.response.payload for row in assembled_dfs[0].orderBy("url").collect()
    ] == [b"abc", b"abc", b""]


def test_handles_empty_input(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_captures(spark, tmp_path).count() == 0


def test_sample_pages_match_reference(spark, sample_tables):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted_rows(
        queries.read_table(spark, sample_tables, "pages"), "page_id", "html"
    ):
        type_and_original_id = (
            ("revisit", first_id_by_html[html])
            if first_id_by_html.setdefault(html, page_id) != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html), *type_and_original_id)
        )
    assert [
        row[:5] for row in sorted_rows(queries.archived_captures(spark, sample_tables))
    ] == expected
