"""Test SimHash groups against all-pairs comparison, and the Golay key guarantee against every bit error pattern."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_texts,
)
from tillflow.llm import golay, plans
from tillflow.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_groups(texts: dict) -> dict:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = reference_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if within_hamming_distance(*map(fingerprints.get, pair))
        ),
    )
    return {
        doc_id: (fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    }


def within_hamming_distance(a: int, b: int, max_distance: int = 3) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_nearby_codewords_returns_exactly_those_within_four_bits():
    codewords = [0]
    for shift in range(12):
        codewords += [word ^ 0b110001110101 << shift for word in codewords]
    segments = np.random.default_rng(1).integers(0, 1 << 23, 200)
    segment_indices, codeword_indices = golay.nearby_codewords(segments)
    for i, segment in enumerate(segments.tolist()):
        assert set(codeword_indices[segment_indices == i]) == {
            word >> 11
            for word in codewords
            if within_hamming_distance(word, segment, 4)
        }
    assert set(np.bincount(segment_indices)) == {1, 6}


@pytest.mark.parametrize("mark", [0, 2**64 - 1, 0x9E3779B97F4A7C15, 0x0123456789ABCDEF])
def test_fingerprints_within_three_bits_share_a_key(mark):
    error_masks = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(64), size)
    ]
    shares_key = np.zeros(len(error_masks), bool)
    for row_indices, keys, _ in golay.fuzzy_keys(
        np.array([mark ^ mask for mask in error_masks], np.uint64)
    ):
        shares_key[row_indices[np.isin(keys, keys[row_indices == 0])]] = True
    assert shares_key.all()


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 256), (3, 24), (1, 256)])
def test_dense_cluster_matches_all_pairs_components_with_fewer_edges(
    spark, distance, bucket_size
):
    rng = random.Random(2)
    cluster = {
        0x1234_5678_9ABC_DEF0 ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(900)
    }
    fingerprints = np.array(
        list(
            cluster | {fingerprint ^ 1 << rng.randrange(64) for fingerprint in cluster}
        ),
        np.uint64,
    ).view(np.int64)
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        bucket_size,
    ).collect()
    pairs = [
        pair
        for pair in combinations(fingerprints.tolist(), 2)
        if within_hamming_distance(*pair, distance)
    ]
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(fingerprints.tolist(), pairs)
    assert len(edges) < 10 * len(fingerprints)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_text(1, 140_000),
        generate_text(1, 140_000) + " more",
    ]
    actual = collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts)), "fingerprint", "component_id"
    )
    assert {
        doc_id: (fingerprint % 2**64, group)
        for doc_id, (fingerprint, group) in actual.items()
    } == reference_duplicate_groups(dict(enumerate(texts)))
    assert actual[len(texts) - 1][1] == len(texts) - 2


def test_groups_match_reference_on_sample_documents(spark, small_tables):
    expected = {
        doc_id: (f"{fingerprint:016x}", group)
        for doc_id, (fingerprint, group) in reference_duplicate_groups(
            load_texts(small_tables)
        ).items()
    }
    assert (
        collect_by_doc_id(
            plans.near_duplicates(spark, small_tables), "fingerprint", "component_id"
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_ids_last(spark):
    near_duplicate = generate_text(1, 3000)
    exact_duplicate = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (None, near_duplicate),
        (9, near_duplicate),
        (4, near_duplicate + " end"),
        (5, exact_duplicate),
        (5, exact_duplicate),
        (None, null_id_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (4, near_duplicate + " end"),
        (5, exact_duplicate),
        (None, null_id_text),
    ]


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 3"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 4)
