"""Test SimHash clustering against bit-by-bit reference fingerprints and an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from skyledger.llm import golay, queries, simhash
from tests.builders import sorted_rows
from tests.llm.builders import (
    reference_components,
    make_documents_df,
    replace_words,
    edge_case_documents,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def plain_classes(fingerprints: list[tuple], max_distance: int = 3) -> Counter:
    labels = reference_components(
        {bits for _, bits in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    min_id_by_label = {}
    for doc_id, bits in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_label.setdefault(labels[bits], doc_id)
    return Counter(
        (doc_id, bits, min_id_by_label.get(labels[bits]))
        for doc_id, bits in fingerprints
    )


def to_unsigned_rows(df) -> Counter:
    return Counter(
        (doc_id, bits % 2**64, component) for doc_id, bits, component in sorted_rows(df)
    )


def bit_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    position_sets = (
        positions
        for count in range(max_flips + 1)
        for positions in itertools.combinations(range(num_bits), count)
    )
    return [sum(1 << position for position in positions) for positions in position_sets]


def test_words_within_two_bits_share_one_of_their_one_or_six_codewords():
    for word in random.Random(1).sample(range(1 << 23), 40):
        word_indices, codeword_indices = golay.find_nearby_codewords(
            word ^ np.array(bit_flip_masks(23, 2))
        )
        assert set(np.bincount(word_indices)) <= {1, 6}
        assert set(
            word_indices[np.isin(codeword_indices, codeword_indices[word_indices == 0])]
        ) == set(word_indices)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fingerprints_within_max_distance_always_share_a_key(max_distance):
    masks = np.array(bit_flip_masks(64, max_distance), np.uint64).view(np.int64)
    for fingerprint in np.random.default_rng(2).integers(-(2**63), 2**63, 5):
        keys, key_fingerprints = simhash.generate_fuzzy_keys(
            fingerprint ^ masks, simhash.build_key_layouts(max_distance)
        )
        assert len(
            np.unique(
                key_fingerprints[np.isin(keys, keys[key_fingerprints == fingerprint])]
            )
        ) == len(masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = simhash.generate_fuzzy_keys(
        np.random.default_rng(3).integers(-(2**63), 2**63, 20_000),
        simhash.build_key_layouts(3),
    )
    assert len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(
    ("max_distance", "slice_members"), [(3, 1024), (3, 16), (3, 1), (6, 64)]
)
def test_dense_fingerprint_clusters_match_reference_for_any_slice_size(
    cluster_like, max_distance, slice_members
):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(22), rng.randint(0, 9)))
        for _ in range(900)
    ]
    chain = [(1 << length) - 1 for length in range(0, 65, 3)]
    fingerprints = list(
        enumerate([*neighbours, *chain, *[rng.getrandbits(64) for _ in range(50)]])
    )
    signed_rows = [
        (doc_id, (bits + 2**63) % 2**64 - 2**63) for doc_id, bits in fingerprints
    ]
    fingerprints_df = cluster_like.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    result_df = simhash.cluster_fingerprints(
        fingerprints_df, max_distance, slice_members
    )
    assert to_unsigned_rows(result_df) == plain_classes(fingerprints, max_distance)


def make_corpus() -> list[tuple]:
    long_text = generate_text("copied", 3000)
    near_duplicates = [
        long_text,
        replace_words(long_text, 7),
        long_text.replace("ka", "KA"),
    ]
    texts = [*near_duplicates, "two words", "É", "é", generate_text("other", 300)]
    return [*enumerate(texts), *edge_case_documents()]


def test_clusters_near_duplicates_and_edge_case_rows(spark):
    actual = to_unsigned_rows(
        simhash.cluster_near_duplicates(make_documents_df(spark, make_corpus()))
    )
    assert actual == plain_classes(
        [(row[0], reference_fingerprint(row[1])) for row in make_corpus()]
    )
    assert {doc_id for doc_id, _, component in actual if component == 0} == {0, 1, 2}


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [*make_corpus(), (6, generate_text("other", 300))]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 4, 5, 6, 900, 903, 904, 905, None]
    )


def test_keeps_every_cluster_with_null_or_duplicate_ids(cluster_like):
    a, b, c, d = (generate_text(seed, 80) for seed in "abcd")
    null_id_rows = [(None, text) for text in (a, a, a.replace("ka", "KA"), b, None)]
    rows = [*null_id_rows, (7, b), (7, c), (8, c), (8, d)]
    deduplicated_rows = simhash.drop_near_duplicates(
        make_documents_df(cluster_like, rows)
    ).collect()
    actual = Counter(
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_rows
    )
    assert actual == Counter([(None, a), (7, b), (7, c), (8, d), (None, None)])


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert simhash.cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.build_key_layouts(9)


def test_sample_documents_match_reference(spark, sample_tables):
    texts = sorted_rows(
        queries.read_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    expected = plain_classes(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts]
    )
    assert sorted_rows(queries.simhash_classes(spark, sample_tables)) == [
        (i, f"{bits:016x}", c) for i, bits, c in expected
    ]
