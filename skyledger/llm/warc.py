"""Write pages as WARC transactions, and assemble WARC records into one nested row per capture."""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import string
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import warc_format
from skyledger.llm.batches import (
    MAX_SLICE_BYTES,
    map_partitions,
    map_slices,
    text_or_empty,
)
from skyledger.llm.linking import salted_join
from skyledger.session import checkpoint, storing
from skyledger.sources.files import Folder

TARGET_FILE_BYTES = 128 << 20
PAGE_ID_FIELD = "page-id"
PLACEHOLDER_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f\s]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_RECORD_ID = re.compile(r"<[^>]*>")
_RECORDS_SCHEMA = """
    record_type string, record_id string, concurrent_to array<string>, refers_to string, url string, date string,
    first_line string, fields array<struct<name: string, value: string>>,
    payload_bytes long, payload_digest string, payload binary
"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
    gzip_level: int = 1,
) -> None:
    """Write a request, a response and a metadata record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id (nulls last)
    keeps the response and the others get a revisit record that refers to it. Null html becomes an empty
    payload, a null url becomes ``PLACEHOLDER_URL``, and whitespace and control characters in a url are
    percent-encoded. Duplicate rows are written again with the same record ids. Other columns are ignored.

    ``output_dir`` must not exist. Each ``.warc.gz`` file written to it holds up to about ``file_bytes`` of payload.
    """
    payload = text_or_empty("html").cast("binary")
    url = F.coalesce(F.col("url").cast("string"), F.lit(PLACEHOLDER_URL))
    hashed = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    hashed = hashed.withColumn("digest", F.unhex(F.sha1("payload")))
    keyed = hashed.withColumn(
        "name", F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )

    digests = checkpoint(
        keyed.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "name", "url")).alias(
        "first"
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(first_page, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    originals = duplicates.select(
        "digest",
        F.col("first.name").alias("original"),
        F.col("first.url").alias("original_url"),
    )
    revisits = salted_join(
        digests.select("name", "digest"), originals, "digest", "name"
    ).filter("name != original")
    captures = keyed.join(
        checkpoint(revisits.drop("digest").distinct()).hint("shuffle_hash"),
        "name",
        "left",
    )
    date = f"{captured_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize(*columns: pa.Array) -> Sequence:
        rows = zip(*[column.to_pylist() for column in columns])
        members = (
            warc_format.compress_record(*record, gzip_level)
            for row in rows
            for record in _build_capture_records(date, *row)
        )
        return [[warc_format.ensure_trailing_zero(b"".join(members))[:-1]]]

    # Use Spark's text writer for its commit protocol, which makes task retries safe. It writes bytes unchanged
    # but requires a line separator, so each row omits its trailing zero byte and the writer adds it back.
    captures = captures.select(
        "name", "page_id", "url", "payload", "digest", "original", "original_url"
    )
    with storing(pages.sparkSession):
        chunks = map_slices(captures, "value binary", serialize).select(
            F.col("value").cast("string")
        )
        writer = chunks.write.option(
            "maxRecordsPerFile", max(1, file_bytes // MAX_SLICE_BYTES)
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    output_folder = Folder(pages.sparkSession, output_dir)
    for name in output_folder.names("."):
        if name.startswith("part-"):
            output_folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per record. A corrupt file fails the job.

    ``first_line`` and ``fields`` are parsed from an HTTP message or a block of WARC fields. The payload's
    size and base32 SHA-1 are computed even if the payload is dropped; a revisit has only its declared
    digest. Each task holds one compressed file in memory at a time, which Spark limits to 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            rows, buffered_bytes = [], 0
            try:
                for fields, block in warc_format.iter_records(content.as_buffer()):
                    rows.append(_parse_record_row(fields, block, with_payloads))
                    buffered_bytes += len(block) + 256
                    if buffered_bytes > MAX_SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(
                    f"{file_path} is not a sound WARC file: {error}"
                ) from error
            yield list(zip(*rows))

    return map_partitions(
        spark.read.format("binaryFile").load(path).select("path", "content"),
        _RECORDS_SCHEMA,
        parse_files,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``read_records``, with its transaction's records nested in it.

    Records are linked, across files, if either references the other in ``WARC-Concurrent-To``; metadata
    may also reference the request. ``request`` is null if there is none and the one with the
    lowest id if there are several, and ``metadata`` is deduplicated. A revisit takes its
    payload from ``original``, the response it refers to, which is null if that response is missing from
    the input. Requests and metadata that match no capture are dropped.

    ``records`` is scanned twice: for the headers, used to assemble captures, and for the payloads, which are joined last.
    """
    responses = records.filter("record_type = 'response' AND payload IS NOT NULL")
    payloads = responses.select(
        F.concat_ws(" ", "record_id", "payload_digest").alias("holder"), "payload"
    )
    records = checkpoint(records.drop("payload"))
    captures = records.filter(F.col("record_type").isin("response", "revisit"))
    link_key = F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias(
        "link"
    )
    links = captures.select("record_id", link_key)

    def join_linked_records(
        record_type: str, capture_links: DataFrame, *columns: str
    ) -> DataFrame:
        matching = records.filter(F.col("record_type") == record_type)
        return (
            matching.select(
                link_key, F.struct("record_id", *columns).alias(record_type)
            )
            .join(capture_links, "link")
            .drop("link")
        )

    requests = checkpoint(join_linked_records("request", links, "first_line", "fields"))
    links = links.unionByName(
        requests.select("record_id", F.col("request.record_id").alias("link"))
    )
    linked_records = (
        requests.unionByName(
            join_linked_records("metadata", links, "fields"), allowMissingColumns=True
        )
        .groupBy("record_id")
        .agg(
            F.min("request").alias("request"),
            F.array_sort(F.collect_set("metadata")).alias("metadata"),
        )
    )
    joined = captures.drop("concurrent_to").join(linked_records, "record_id", "left")
    transactions = checkpoint(
        joined.withColumn("metadata", F.coalesce("metadata", F.array()))
    )

    def prefer_original(name: str) -> Column:
        return F.coalesce(f"original.{name}", name).alias(name)

    status = F.regexp_extract("first_line", r"^\S+ (\d{3})", 1).try_cast("int")
    return _attach_payloads(
        transactions, payloads.dropDuplicates(["holder"]).hint("merge")
    ).select(
        "record_id",
        "record_type",
        "url",
        F.try_to_timestamp("date").alias("captured_at"),
        "request",
        F.struct(
            status.alias("status"),
            "fields",
            prefer_original("payload_bytes"),
            prefer_original("payload_digest"),
            "payload",
        ).alias("response"),
        "metadata",
        F.col("original")
        .dropFields("payload_bytes", "payload_digest")
        .alias("original"),
    )


def get_metadata_field(metadata: str, name: str) -> Column:
    """Return the first value of the field ``name`` in a column of metadata records, or null if absent."""
    return F.get(
        F.filter(F.flatten(f"{metadata}.fields"), lambda field: field["name"] == name),
        0,
    )["value"]


def sha1_hex_to_base32(hex_digest: str) -> Column:
    """Convert a column of hex SHA-1 digests to the base32 used in WARC. Ten hex digits map to eight characters."""
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*groups), string.digits + letters[:22], letters + "234567"
    )


def _attach_payloads(transactions: DataFrame, payloads: DataFrame) -> DataFrame:
    is_revisit = F.col("record_type") == "revisit"
    responses = transactions.filter(~is_revisit).withColumn(
        "holder", F.concat_ws(" ", "record_id", "payload_digest")
    )
    revisits = checkpoint(_resolve_revisits(transactions.filter(is_revisit), responses))
    resolved = salted_join(revisits, payloads, "holder", "record_id", "left")
    return responses.join(payloads, "holder", "left").unionByName(
        resolved, allowMissingColumns=True
    )


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    original = F.struct(
        "record_id", "url", "metadata", "payload_bytes", "payload_digest"
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"), "holder", original.alias("original")
    )
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return salted_join(revisits, referenced, "refers_to", "record_id", "left")


def _parse_record_row(
    fields: warc_format.Fields, block: bytes, with_payload: bool
) -> tuple:
    record_type = fields.get("warc-type")
    content_type = fields.get("content-type", "")
    first_line = None
    block_fields = {}
    payload = block
    if content_type.startswith("application/http"):
        first_line, block_fields, payload = warc_format.parse_http_message(block)
    elif content_type.startswith("application/warc-fields"):
        block_fields = warc_format.parse_fields(block)
        payload = b""

    if record_type == "revisit":
        payload_columns = (
            None,
            fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
            None,
        )
    elif payload or record_type == "response":
        payload_columns = (
            len(payload),
            warc_format.base32_sha1(payload),
            payload if with_payload else None,
        )
    else:
        payload_columns = None, None, None
    return (
        record_type,
        fields.get("warc-record-id"),
        _RECORD_ID.findall(fields.get("warc-concurrent-to", "")),
        fields.get("warc-refers-to"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        first_line,
        list(block_fields.items()),
        *payload_columns,
    )


def _build_capture_records(
    date: str,
    name: bytes,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    original_name: bytes | None,
    original_url: str | None,
) -> Iterator[tuple[warc_format.Fields, bytes]]:
    """Yield the header fields and block of a page's request, response (or revisit) and metadata records."""
    url, response_id = _escape_header_url(url), _make_record_id(date, name, "response")

    def build_fields(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_fields: warc_format.Fields,
    ) -> warc_format.Fields:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return common_fields | extra_fields | {"Content-Type": content_type}

    def build_linked_record(
        record_type: str, content_type: str, block: str
    ) -> tuple[warc_format.Fields, bytes]:
        link = {"WARC-Concurrent-To": response_id}
        return (
            build_fields(
                record_type,
                _make_record_id(date, name, record_type),
                content_type,
                link,
            ),
            block.encode(),
        )

    host, path = _HOST_AND_PATH.match(url).groups("")
    yield build_linked_record(
        "request",
        "application/http; msgtype=request",
        f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n",
    )

    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_type, extra_fields = "response", {
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode()
    }
    if original_name is not None:
        record_type, payload = "revisit", b""
        extra_fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(date, original_name, "response"),
            "WARC-Refers-To-Target-URI": _escape_header_url(original_url),
            "WARC-Refers-To-Date": date,
        }
    yield build_fields(
        record_type, response_id, "application/http; msgtype=response", extra_fields
    ), http_header + payload

    yield build_linked_record(
        "metadata",
        "application/warc-fields",
        "" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n",
    )


def _make_record_id(date: str, name: bytes, record_type: str) -> str:
    """Return a name-based UUID, so that a retried task writes the same ids and a revisit can reference its original."""
    digest = hashlib.md5(name + f"{date}{record_type}".encode()).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-3{digest[13:16]}-8{digest[17:20]}-{digest[20:]}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
