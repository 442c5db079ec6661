"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
See the underlying operators for how null, empty, long, tied and duplicate rows are handled. Extra columns
pass through every stage except the last, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import mixing, packing, quality, queries, simhash
from skyledger.llm.pii import redaction
from skyledger.session import new_scratch_path, storing


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on those labelled good."""
    return quality.keep_good_documents(
        docs,
        queries.train_reference_model(
            docs, queries.read_table(spark, sf_dir, "labels")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the row with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with its entity type. No rows are dropped."""
    return redaction.redact_documents(docs, redaction.train_span_model(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents to meet each source's target word share. Repeated rows keep their id."""
    return mixing.mix_documents(docs, queries.cycling_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign its chunks to sequence positions for ``packing.assemble_sequences``."""
    packed_df = packing.pack_documents(docs, carry=queries.with_checksum)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with storing(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
