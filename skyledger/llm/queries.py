"""Predefined corpus jobs. Each takes a SparkSession and a folder of Parquet tables."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    extraction,
    kneser_ney,
    minhash,
    mixing,
    packing,
    paragraphs,
    quality,
    simhash,
    topk,
    warc,
)
from skyledger.llm.pii import redaction
from skyledger.llm.pii.candidates import RULE_BASED_KINDS
from skyledger.session import apply_defaults, new_scratch_path

QUANTIZATION_STEPS = 64
NEIGHBOURS = 20
QUERY_EVERY = 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a job's input table, applying the library's defaults to any unset session configs."""
    return apply_defaults(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{table}.parquet"
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, then read back and list the captures."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, folder, "pages"),
        archive_path,
        datetime.datetime.now(datetime.UTC),
    )
    captures = warc.assemble_captures(warc.read_records(spark, archive_path))
    return captures.withColumn("sha1", F.sha1("response.payload")).select(
        warc.get_metadata_field("metadata", warc.PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        F.length("response.payload").cast("long").alias("payload_bytes"),
        warc.sha1_hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        warc.get_metadata_field("original.metadata", warc.PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
        "url",
        F.col("request.first_line").alias("request_line"),
        "response.status",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's rule-based PII spans by kind, and list all spans, including model predictions."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, folder, "documents")
    rule_spans = F.filter("spans", lambda span: span.is_certain)
    return redaction.detect_pii_spans(docs, redaction.train_span_model(docs)).select(
        "doc_id",
        *map(count_rule_spans, RULE_BASED_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by inner product after quantization."""

    def quantize(component: Column) -> Column:
        scaled = QUANTIZATION_STEPS * component.cast("double")
        # floor() would convert NaN and infinity to integers, and doubles of 2^52 or more are already integral.
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    neighbours = topk.top_k_inner_products(
        vectors, queries, NEIGHBOURS, exclude_self=True
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences, and return each piece's position and a checksum of its token IDs."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(
        docs, carry=lambda pieces: with_checksum(pieces).drop("ids")
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that already appear in an earlier document."""
    return paragraphs.deduplicate_passages(read_table(spark, folder, "documents"))


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized data mix weighted by ``cycling_weights``."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), cycling_weights)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    texts = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "shared_lines",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's packed MinHash fingerprint."""
    return minhash.add_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag, using a model trained on the documents labelled good."""
    docs = read_table(spark, folder, "documents")
    return quality.score_documents(
        docs, train_reference_model(docs, read_table(spark, folder, "labels"))
    )


def train_reference_model(
    docs: DataFrame, labels: DataFrame
) -> kneser_ney.LanguageModel:
    return kneser_ney.train(quality.select_trusted_documents(docs, labels))


JOBS = (
    archived_captures,
    main_texts,
    quality_verdicts,
    document_fingerprints,
    simhash_classes,
    texts_without_repeats,
    personal_data_report,
    highest_inner_products,
    source_mix,
    packed_pieces,
)
