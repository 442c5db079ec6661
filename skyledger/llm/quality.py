"""Filter out documents whose perplexity under a model of trusted text is unusually high for their language."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import kneser_ney
from skyledger.llm.kneser_ney import LanguageModel
from skyledger.llm.linking import salted_join
from skyledger.operators.joins import filter_by_ids
from skyledger.session import checkpoint

# Broadcast up to this many trusted IDs; above that, use a bitset with this many words. Either takes about 30 MB.
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Thresholds:
    """Limit a document's perplexity to ``tolerance`` times the ``quantile`` over distinct texts in its language.

    The mean over a few tokens is noisy, so an extra margin of ``noise_nats / sqrt(token count)`` is allowed.
    A language with fewer than ``least_documents`` documents falls back to the quantile across all languages.
    A text below ``familiar_perplexity`` is assumed to have been memorized from its near duplicates.
    It passes, but is excluded from the quantile because it is not representative of unseen text.
    """

    quantile: float = 0.6
    tolerance: float = 8.0
    noise_nats: float = 20.0
    least_documents: int = 20
    familiar_perplexity: float = 50.0


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled good and non-toxic, deduplicated by text so that no text is overweighted."""
    good_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    hashed_df = docs.filter(F.col("text") != "").select(
        "doc_id", F.xxhash64("text").alias("content")
    )
    deduplicated_df = (
        hashed_df.join(good_ids, "doc_id", "left_semi")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return filter_by_ids(
        docs.select("doc_id", "text"),
        "doc_id",
        deduplicated_df.select("doc_id"),
        _MAX_BROADCAST_IDS,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and a ``keep`` flag for every row.

    Texts are scored in full, and the quantiles are exact over the corpus. A null, empty or blank text has
    null perplexity and is not kept, and a null language forms its own group. A perplexity equal to the
    threshold passes. IDs may be null, duplicate rows get the same result, and other columns are ignored.
    """
    return _score_against_thresholds(docs, model, thresholds).drop("doc_key")


def keep_good_documents(
    docs: DataFrame, model: LanguageModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that ``score_documents`` flags as ``keep``, with all their columns."""
    passing_keys = checkpoint(
        _score_against_thresholds(docs, model, thresholds)
        .filter("keep")
        .select("doc_key")
    )
    return docs.join(
        passing_keys.hint("shuffle_hash"),
        _doc_key(docs) == passing_keys.doc_key,
        "left_semi",
    )


def _doc_key(docs: DataFrame) -> Column:
    return F.xxhash64(
        docs["doc_id"], F.isnull(docs["lang"]), docs["lang"], docs["text"]
    )


def _score_against_thresholds(
    docs: DataFrame, model: LanguageModel, thresholds: Thresholds
) -> DataFrame:
    keyed_df = docs.select(_doc_key(docs).alias("doc_key"), "doc_id", "lang", "text")
    content_hash = F.xxhash64("text").alias("content")
    distinct_df = keyed_df.groupBy("doc_key", "doc_id", "lang", content_hash).agg(
        F.count("*").alias("copies")
    )
    scored_df = distinct_df.join(
        kneser_ney.compute_cross_entropies(keyed_df, model), "doc_key"
    )
    scored_df = checkpoint(
        scored_df.withColumns(
            {"n_words": F.expr("tokens DIV copies - 1"), "language": F.array("lang")}
        )
    )

    with_quantiles_df = salted_join(
        scored_df,
        _log_perplexity_quantiles(scored_df, thresholds),
        "language",
        "doc_key",
        "left",
    )
    noise_margin = thresholds.noise_nats / F.sqrt(F.col("n_words") + 1)
    perplexity = F.when(F.col("n_words") > 0, F.exp("nats"))
    threshold = thresholds.tolerance * F.exp(
        F.coalesce("usual", F.lit(_familiar_log_perplexity(thresholds))) + noise_margin
    )
    return with_quantiles_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_key",
        "doc_id",
        "lang",
        "n_words",
        perplexity.alias("perplexity"),
        threshold.alias("threshold"),
        F.coalesce(perplexity <= threshold, F.lit(False)).alias("keep"),
    )


def _familiar_log_perplexity(thresholds: Thresholds) -> float:
    return math.log(thresholds.familiar_perplexity)


def _log_perplexity_quantiles(
    scored_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute each language's quantile from a histogram of 0.01-nat bins, whose size does not grow with the corpus."""
    unseen_df = scored_df.filter(
        (F.col("n_words") > 0) & (F.col("nats") >= _familiar_log_perplexity(thresholds))
    )
    # Deduplicate so that a heavily duplicated text cannot determine the threshold.
    binned = (
        unseen_df.select("language", "content", "nats")
        .distinct()
        .groupBy("language", F.round("nats", 2).alias("nats"))
    )
    histogram = checkpoint(binned.agg(F.count("*").alias("documents")))
    quantile = F.percentile("nats", thresholds.quantile, F.col("documents"))
    global_quantile = histogram.agg(quantile).first()[0]
    language_quantile = F.when(
        F.sum("documents") >= thresholds.least_documents, quantile
    ).otherwise(global_quantile)
    return histogram.groupBy("language").agg(language_quantile.alias("usual"))
