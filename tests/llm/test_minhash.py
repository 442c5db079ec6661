"""Tests for one-permutation MinHash against exact Jaccard similarity and a pure-Python reference implementation."""

from __future__ import annotations

import functools
import statistics

import pytest
import xxhash

from skyledger.llm.__main__ import main
from skyledger.llm.minhash import MinHasher, add_fingerprints
from tests.builders import sorted_rows
from tests.llm.builders import make_documents_df, edge_case_documents, generate_text


def shingle_set(text: str) -> set[tuple]:
    words = [word.decode() for word in text.lower().encode().split()]
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def chained_hash(parts) -> int:
    return functools.reduce(
        lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
    )


def reference_fingerprint(text: str | None) -> bytes:
    bin_minima = {}
    for hash_value in sorted(
        chained_hash(map(str.encode, shingle)) for shingle in shingle_set(text or "")
    ):
        bin_minima.setdefault(hash_value >> 57, hash_value & 255)

    def densification_rank(empty_bin: int, source_bin: int) -> int:
        return (
            chained_hash(
                bin_index.to_bytes(8, "little") for bin_index in (empty_bin, source_bin)
            )
            + 2**55
        ) % 2**56

    source_bins = [
        (
            bin_index
            if bin_index in bin_minima
            else min(
                bin_minima,
                key=lambda source_bin: densification_rank(bin_index, source_bin),
            )
        )
        for bin_index in range(128)
    ]
    return bytes(bin_minima[source_bin] for source_bin in source_bins)


def estimate_similarities(spark, hasher: MinHasher, pairs: list[tuple]) -> list[float]:
    texts = spark.createDataFrame(pairs, "one string, other string")
    fingerprints = texts.select(
        *[hasher.fingerprint(name).alias(name) for name in texts.columns]
    )
    return [
        row[0]
        for row in fingerprints.select(hasher.similarity("one", "other")).collect()
    ]


def test_fingerprints_match_reference_on_edge_cases(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 5)),
            (2, generate_text(2, 6).upper()),
            *edge_case_documents(),
        ],
    )
    result = add_fingerprints(docs)
    assert result.columns == docs.columns and result.count() == docs.count()
    assert all(
        fingerprint == reference_fingerprint(text)
        for text, fingerprint in sorted_rows(result, "text", "fingerprint")
    )
    assert add_fingerprints(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(bins=256, bits=1), MinHasher(bins=64, bits=16)]
)
@pytest.mark.parametrize("words", [24, 1200])
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, hasher, words):
    shared_prefixes = [generate_text(seed, words * 2 // 3) for seed in range(150)]
    pairs = [
        tuple(f"{text} {generate_text((text, side), words // 3)}" for side in "ab")
        for text in shared_prefixes
    ]
    exact_similarities = [
        len(left & right) / len(left | right)
        for left, right in (map(shingle_set, pair) for pair in pairs)
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, hasher, pairs), exact_similarities
        )
    ]
    assert abs(statistics.mean(errors)) < 0.02 and statistics.stdev(errors) < 0.09


def test_similarity_of_equal_unrelated_and_null_texts(spark):
    pairs = [
        (generate_text(1, 50), generate_text(1, 50).upper()),
        (None, " "),
        (generate_text(1, 500), generate_text(2, 500)),
        ("", "word"),
    ]
    assert estimate_similarities(spark, MinHasher(), pairs) == pytest.approx(
        [1, 1, 0, 0], abs=0.03
    )
    null_fingerprint_df = spark.createDataFrame(
        [(None, bytes(128))], "one binary, other binary"
    )
    assert (
        null_fingerprint_df.select(MinHasher().similarity("one", "other")).first()[0]
        is None
    )


def test_plan_has_no_python_udf_or_shuffle(spark, sample_tables, capsys):
    add_fingerprints(spark.read.parquet(f"{sample_tables}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_fingerprint_job_runs_from_cli(spark, tmp_path):
    make_documents_df(spark, [(1, "some words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "document-fingerprints",
            "--inputs",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, reference_fingerprint("some words"))
    ]
