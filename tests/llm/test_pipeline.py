"""Test each pipeline stage on documents with injected cases, on edge-case rows and on empty input."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import tokens
from tests.builders import sorted_rows
from tests.faults import simulate_executor_loss
from tests.llm.builders import (
    make_documents_df,
    replace_words,
    edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
LONG_TEXT = generate_text("copied", 3000)
# Includes synthetic PII and deliberately corrupted text.
INJECTED_DOCUMENTS = [
    (500, LONG_TEXT),
    (501, replace_words(LONG_TEXT, 7)),
    (502, f"{generate_text(502, 200)} jo@mail.example"),
    (503, "BUY!! NOW!! " * 99),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    """Return the input DataFrame and each stage's output. All shuffle output is dropped between planning and running a stage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(seed, 1, 0) for seed in range(80)], LABELS_SCHEMA
    ).write.parquet(str(data_dir / "labels.parquet"))
    clean_rows = [
        (seed, generate_text(seed, 300), "en", "web" if seed % 4 else "books")
        for seed in range(160)
    ]
    dfs = [
        make_documents_df(
            spark, [*clean_rows, *INJECTED_DOCUMENTS, *edge_case_documents()]
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_df = stage(spark, dfs[-1], str(data_dir))
        simulate_executor_loss(spark)
        stage_df.write.parquet(str(data_dir / name))
        dfs.append(spark.read.parquet(str(data_dir / name)))
    return dfs


def removed_doc_ids(before_df, after_df) -> Counter:
    return Counter(row.doc_id for row in before_df.exceptAll(after_df).collect())


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[1:-1])


def test_drops_low_quality_and_blank_rows_then_duplicates(results):
    assert removed_doc_ids(*results[0:2]) == {503: 1, 900: 1, 901: 1, 902: 1}
    assert removed_doc_ids(*results[1:3]) == {501: 1, 906: 2}


def test_redacts_only_pii(results):
    assert removed_doc_ids(*results[2:4]) == {502: 1}
    assert results[3].filter("doc_id = 502").first().text.endswith(" [EMAIL]")


def test_source_mix_matches_weights(results):
    before, after = Counter(), Counter()
    for word_counts, df in ((before, results[3]), (after, results[4])):
        for source, text in sorted_rows(df, "source", "text"):
            word_counts[source] += len(text.encode().split())
    remaining_words = before.total() - 3 * before[None]
    assert after == pytest.approx(
        {
            "books": remaining_words / 3,
            "web": 2 * remaining_words / 3,
            None: 3 * before[None],
        },
        rel=0.005,
    )


def test_output_sequences_contain_every_token_of_mixed_corpus(results):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer_json())
    expected = Counter(
        token_id
        for (text,) in sorted_rows(results[4], "text")
        for token_id in [*tokenizer.encode(text).ids, 1]
    )
    assert (
        Counter(
            np.frombuffer(
                b"".join(row.ids for row in results[5].collect()), "<u4"
            ).tolist()
        )
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
