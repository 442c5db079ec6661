"""Test the sharded model against a reference model, and the quality filter on junk, clean and held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import kneser_ney, packets, quality, queries
from skyledger.llm.vocabulary import (
    END,
    HASH_BITS,
    NUM_SHAPES,
    START,
    STUTTER,
    TokenBatch,
)
from tests.builders import sorted_rows
from tests.llm.builders import (
    make_documents_df,
    replace_words,
    edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def to_token_ids(*texts: str) -> list[int]:
    tokens = TokenBatch.of(pa.array(texts))
    return tokens.ids[tokens.seats].tolist()


def trigrams(ids: list[int]) -> list[tuple]:
    return list(zip([START, START, *ids], [START, *ids], ids[:-1]))


class ReferenceTrigramModel:
    def __init__(self, texts: list[str], drop_singletons: bool):
        filtered_ids = [
            [word for word in to_token_ids(text) if word != STUTTER] for text in texts
        ]
        counts = {
            3: Counter(ngram for ids in filtered_ids for ngram in trigrams(ids)),
            2: Counter(),
        }
        for ngram, count in counts[3].items():
            counts[2][ngram[1:]] += count if ngram[1] == START else 1
        counts[1] = Counter(ngram[1:] for ngram in counts[2])
        self.discounts = {
            n: kneser_ney.modified_discounts(
                Counter(ngram_counts.values()), drop_singletons
            )
            for n, ngram_counts in counts.items()
        }
        self.shapes = Counter(
            [*range(NUM_SHAPES), *[word >> HASH_BITS for (word,) in counts[1]]]
        )
        self.followers = defaultdict(Counter)
        for ngram, count in (counts[1] + counts[2] + counts[3]).items():
            self.followers[ngram[:-1]][ngram[-1]] = count

    def probability(self, ngram: tuple) -> float:
        base_prob = (
            self.shapes[ngram[-1] >> HASH_BITS]
            / self.shapes.total()
            / kneser_ney.WORDS_PER_SHAPE
        )
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else base_prob
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        discounted_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + discounted_mass * backoff_prob
        ) / counts.total()

    def whole_mass(self, context: tuple) -> float:
        vocab_size_by_shape = Counter(word >> HASH_BITS for word in self.followers[()])
        oov_weights = {
            shape << HASH_BITS
            | 1: kneser_ney.WORDS_PER_SHAPE - vocab_size_by_shape[shape]
            for shape in range(NUM_SHAPES)
        }
        word_weights = dict.fromkeys(self.followers[()], 1) | oov_weights
        return sum(
            weight * self.probability((*context, word))
            for word, weight in word_weights.items()
        )

    def nats(self, text: str) -> float:
        ngrams = trigrams(to_token_ids(text))
        return -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)


def test_discounts_follow_chen_and_goodman():
    assert kneser_ney.modified_discounts(
        {1: 100, 2: 50, 3: 20, 4: 10}
    ) == pytest.approx((0, 0.5, 1.4, 2.0))


def test_token_ids_are_distinct_encode_word_shape_and_mark_repeats():
    the, cat, dog, *rest = to_token_ids(" the cat dog Dog dog!! the the the", "", "the")
    assert cat != dog and cat >> HASH_BITS == dog >> HASH_BITS
    assert len({word >> HASH_BITS for word in (dog, *rest[:2])}) == 3
    assert rest[2:] == [the, the, STUTTER, END, START, END, START, the, END, START]


@pytest.mark.parametrize(
    "values", [[], [0, 255, 256, 65_534], [65_535, 65_536, -1, 2**63 - 1, -(2**63), 7]]
)
def test_pack_and_unpack_round_trip_int64_values(values):
    column = np.array(values, np.int64)
    assert packets.unpack(packets.pack(column, column[::-1])).tolist() == [
        values,
        values[::-1],
    ]


@pytest.mark.parametrize(
    ("drop_singletons", "shard_tokens", "coded_words", "waves", "lane_bytes"),
    [
        (False, 10**6, 40, 1, 100),
        (True, 500, 0, 3, 10**6),
        (True, 10**6, 10**6, 1, 10**6),
    ],
)
def test_scores_match_reference_model_for_any_sharding_and_batching(
    cluster_like, drop_singletons, shard_tokens, coded_words, waves, lane_bytes
):
    train_texts = [
        *[generate_text(seed, 5 + seed) for seed in range(100)],
        generate_text(3, 30),
        "lo lo lo lo mi",
        "",
    ]
    eval_texts = [
        *train_texts[:5],
        *[generate_text(("new", seed), 40) for seed in range(10)],
        "",
        "ka ka ka ka",
        "UNSEEN!! 42",
    ]
    eval_texts.append("ka lo " * 50)
    model = kneser_ney.train(
        make_documents_df(cluster_like, enumerate(train_texts)),
        drop_singletons,
        shard_tokens,
        coded_words,
    )
    reference_model = ReferenceTrigramModel(train_texts, drop_singletons)
    for context in [
        (START, START),
        tuple(to_token_ids("ka lo")[:2]),
        (STUTTER, STUTTER),
    ]:
        assert reference_model.whole_mass(context) == pytest.approx(1)

    texts_df = cluster_like.createDataFrame(
        enumerate(eval_texts), "doc_key long, text string"
    )
    actual = sorted_rows(
        kneser_ney.compute_cross_entropies(texts_df, model, waves, lane_bytes)
    )
    assert [num_tokens for _, num_tokens, _ in actual] == [
        len(text.split()) + 1 for text in eval_texts
    ]
    assert [nats for *_, nats in actual] == pytest.approx(
        list(map(reference_model.nats, eval_texts)), abs=1e-5
    )


def test_model_learns_word_order_when_vocabulary_exceeds_short_code_range(spark):
    lines = [" ".join(f"w{line}x{i}" for i in range(100)) for line in range(800)]
    model = kneser_ney.train(make_documents_df(spark, enumerate(lines * 2)))
    texts = [
        *lines,
        *[" ".join(line.split()[::-1]) for line in lines],
        lines[0].replace("w", "v"),
    ]
    texts_df = spark.createDataFrame(enumerate(texts), "doc_key long, text string")
    *in_vocab_nats, oov_nats = (
        nats
        for *_, nats in sorted_rows(
            kneser_ney.compute_cross_entropies(texts_df, model, waves=1)
        )
    )
    assert (
        max(in_vocab_nats[:800]) < 2 and min(in_vocab_nats[800:]) > 10 and oov_nats > 10
    )


def test_trusted_documents_are_deduplicated_high_quality_and_non_toxic(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (4, "c"),
            (5, "d"),
            (6, None),
            (7, "e"),
            (8, "f"),
        ],
    )
    labels = [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 1),
        (4, 0, 0),
        (5, 1, None),
        (5, 1, None),
        (6, 1, 0),
        (7, None, 0),
    ]
    trusted_df = quality.select_trusted_documents(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert sorted_rows(trusted_df) == [(1, "a"), (5, "d")]


def test_drops_junk_and_keeps_clean_foreign_language_and_edge_case_rows(spark):
    rng = random.Random(1)
    clean_rows = [
        (seed, generate_text(seed, rng.choice([2, 8, 60, 300]))) for seed in range(200)
    ]
    german_rows = [
        (300 + seed, generate_text(seed, 200).title(), "de") for seed in range(30)
    ]
    # Deliberately corrupted text.
    junk_texts = [
        "ka " * 200,
        generate_text(1, 200).upper().replace(" ", "!! "),
        generate_text(2, 200).replace(" ", " | "),
    ]
    junk_texts += [
        generate_text(3, 200).title(),
        " ".join("".join(rng.choices("qwxz", k=7)) for _ in range(2000)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *german_rows,
            *enumerate(junk_texts, 500),
            *edge_case_documents(),
        ],
    )
    model = kneser_ney.train(docs_df.filter("doc_id < 100"))

    scored_rows = quality.score_documents(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count()
    assert sorted(row.doc_id for row in scored_rows if not row.keep) == [
        500,
        501,
        502,
        503,
        504,
        900,
        901,
        902,
    ]
    assert sorted(row.doc_id for row in scored_rows if row.perplexity is None) == [
        900,
        901,
        902,
    ]
    assert (
        len(
            {
                (row.n_words, round(row.perplexity, 6))
                for row in scored_rows
                if row.doc_id in (905, 906)
            }
        )
        == 1
    )
    expected_df = docs_df.filter(
        F.isnull("doc_id") | ~F.col("doc_id").between(500, 902)
    )
    assert sorted_rows(quality.keep_good_documents(docs_df, model)) == sorted_rows(
        expected_df
    )


def test_large_duplicate_clusters_do_not_skew_threshold(spark):
    clean_rows = [(seed, generate_text(seed, 200)) for seed in range(60)]
    near_duplicates = [
        (100 + i, replace_words(generate_text("popular", 300), i)) for i in range(300)
    ]
    # Deliberately corrupted text.
    junk_duplicates = [(1000 + i, "BUY!! NOW!! " * 99) for i in range(900)]
    docs_df = make_documents_df(
        spark, [*clean_rows, *near_duplicates, *junk_duplicates]
    )
    scored_df = quality.score_documents(
        docs_df, kneser_ney.train(docs_df.filter("doc_id BETWEEN 30 AND 199"))
    )
    assert sorted_rows(scored_df.filter("keep"), "doc_id") == [
        (doc_id,) for doc_id, _ in clean_rows + near_duplicates
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    model = kneser_ney.train(make_documents_df(spark, []))
    assert sorted_rows(
        quality.score_documents(
            make_documents_df(spark, [(1, "a b"), (2, None)]), model
        ),
        "keep",
    ) == [(0,), (1,)]
    assert quality.score_documents(make_documents_df(spark, []), model).count() == 0


def test_accuracy_on_held_out_sample_labels(spark, sample_tables):
    docs_df, labels_df = (
        queries.read_table(spark, sample_tables, name)
        for name in ("documents", "labels")
    )
    scored_df = quality.score_documents(
        docs_df,
        queries.train_reference_model(docs_df, labels_df.filter("doc_id % 2 = 0")),
    )
    confusion_matrix = Counter(
        sorted_rows(
            scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"),
            "quality",
            "keep",
        )
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )
