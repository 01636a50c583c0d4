import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from modelyard.llm.components import connected_components
from modelyard.llm.jobs import find_simhash_duplicates
from modelyard.llm.simhash import SimHash, _build_blocking_masks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    replace_random_words,
    lower_words_of,
    prose,
    reference_connected_components,
    sliding_windows,
    with_clashing_columns,
)


def reference_fingerprint(text, width=3):
    words = lower_words_of(text)
    shingles = sliding_windows(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, radius=3):
    adjacency = {
        a: [
            b
            for b in fingerprints
            if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
        ]
        for a in fingerprints
    }
    return reference_connected_components(adjacency)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def create_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


def flip_bits(value, bits):
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def test_sample_matches_all_pairs_reference(spark, small_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = reference_components(fingerprints)
    expected = {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        collect_by_id(
            find_simhash_duplicates(spark, small_dir), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("radius, group_tiles", [(3, 4), (3, 1000), (6, 8)])
def test_preserves_connectivity_across_tiles_and_groups(spark, radius, group_tiles):
    rng = random.Random(radius)
    fingerprints = {0, -1, 7, 15, -8, -(2**63)}
    for _ in range(120):
        current = to_signed_int64(rng.getrandbits(64))
        for _ in range(8):
            # Every other step only sets bits, so the popcount difference equals the Hamming distance.
            eligible_bits = [
                bit
                for bit in range(64)
                if len(fingerprints) % 2 or not current >> bit & 1
            ]
            fingerprints.add(
                current := flip_bits(
                    current,
                    rng.sample(
                        eligible_bits,
                        min(len(eligible_bits), radius + rng.randint(-1, 1)),
                    ),
                )
            )
    edges = SimHash(radius=radius, tile_prints=8, group_tiles=group_tiles).links(
        create_fingerprints_df(spark, fingerprints)
    )
    actual = dict(connected_components(edges).table.collect())
    assert {
        value: actual.get(value, value) for value in fingerprints
    } == reference_components(dict(zip(fingerprints, fingerprints)), radius)


@pytest.mark.parametrize(
    "groups, n_masks", [(1, 4), (2**16, 4), (2**22, 10), (2**28, 20)]
)
def test_every_three_bit_difference_is_excluded_by_some_blocking_mask(groups, n_masks):
    masks = np.array(_build_blocking_masks(3, groups))
    differences = np.array([flip_bits(0, bits) for bits in combinations(range(64), 3)])
    assert (
        len(masks) == n_masks and (differences[:, None] & masks == 0).any(axis=1).all()
    )


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    rng = random.Random(0)
    fingerprints = {
        flip_bits(0, rng.sample(range(64), popcount))
        for popcount in (10, 14, 40, 50)
        for _ in range(64)
    }
    pairs = (
        SimHash(tile_prints=32, group_tiles=1000)
        .tile_pairs(create_fingerprints_df(spark, fingerprints))
        .collect()
    )
    assert len(pairs) == 4 * 3
    assert all(
        len({(value % 2**64).bit_count() for value in left + right}) == 1
        for left, right in pairs
    )


def test_comparisons_scale_linearly_with_fingerprint_count(spark):
    def count_comparisons(n_rows):
        pairs = SimHash(tile_prints=32).tile_pairs(
            spark.range(n_rows).selectExpr("xxhash64(id) AS fingerprint")
        )
        return pairs.selectExpr("sum(size(prints) * size(others))").first()[0]

    assert count_comparisons(16_000) < 4.4 * count_comparisons(4000)


def test_dense_cluster_has_bounded_tile_size_and_edge_count(spark):
    cluster_df = spark.range(2048).selectExpr("id AS fingerprint")
    simhash = SimHash(tile_prints=256)
    max_tile_size, total_size = (
        simhash.tile_pairs(cluster_df)
        .selectExpr("max(size(prints))", "sum(size(prints || others))")
        .first()
    )
    edges = simhash.links(cluster_df)
    assert (
        max_tile_size < 320 and edges.count() < total_size < 2048 * (11 + 55 + 165) / 4
    )
    assert collect_multiset(connected_components(edges).table, "component") == {
        (0,): 2048
    }


def test_splitting_oversized_groups_preserves_internal_and_external_connectivity(spark):
    rng, fingerprints = random.Random(1), set()
    for walk_index in range(250):
        # Most random walks start with the same low 32 bits, which later steps may flip.
        current = to_signed_int64(
            rng.getrandbits(64) if walk_index % 5 == 0 else rng.getrandbits(32) << 32
        )
        for step in range(5):
            fingerprints.add(
                current := flip_bits(
                    current,
                    rng.sample(range(32 if step < 3 else 0, 64), rng.randint(2, 4)),
                )
            )
    simhash = SimHash(tile_prints=8, group_tiles=2)
    df = create_fingerprints_df(spark, fingerprints)
    regrouped = simhash._regroup_crowds(
        simhash._grouped(df, len(fingerprints), _build_blocking_masks(3, 1))
    )
    sizes = dict(regrouped.groupBy("group").count().collect())
    assert min(sizes) < 0 and max(sizes.values()) < 200
    actual = dict(connected_components(simhash.links(df)).table.collect())
    assert {
        value: actual.get(value, value) for value in fingerprints
    } == reference_components(dict(zip(fingerprints, fingerprints)))


def test_comparisons_scale_linearly_with_skewed_blocking_keys(spark):
    def count_comparisons(n_rows):
        fingerprints = spark.range(n_rows).selectExpr(
            "shiftleft(xxhash64(id), IF(id % 3 = 0, 16, 0)) AS fingerprint"
        )
        pairs = SimHash(tile_prints=32, group_tiles=4).tile_pairs(fingerprints)
        return pairs.selectExpr("sum(size(prints) * size(others))").first()[0]

    assert count_comparisons(24_000) < 4.6 * count_comparisons(6000)


def test_handles_edge_case_texts_and_near_duplicates(spark, tiny_blocks):
    near_duplicates = [
        replace_random_words(prose(900, 5), 1 + seed % 4, seed) for seed in range(20)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *near_duplicates, "four words two shingles"])
    )
    docs = with_clashing_columns(
        documents(spark, texts.items()), "fingerprint", "component", "group", "rows"
    )
    fingerprints = {
        doc_id: to_signed_int64(reference_fingerprint(text))
        for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    actual = collect_by_id(SimHash().components(docs), "fingerprint", "component_id")
    assert actual == {
        doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in texts
    }
    assert actual[2] == (0, 0) and len(set(components.values())) < len(
        set(fingerprints.values())
    )


def test_handles_null_ids_and_duplicate_rows(spark, as_if_huge):
    docs = documents(
        spark,
        [(None, "a"), (3, "a"), (3, "a"), (4, "A"), (None, "b"), (6, None), (5, " ")],
    )
    assert collect_multiset(
        SimHash().components(docs), "doc_id", "component_id", "component_size"
    ) == {
        (None, 3, 4): 1,
        (3, 3, 4): 2,
        (4, 3, 4): 1,
        (None, None, 1): 1,
        (5, 5, 2): 1,
        (6, 5, 2): 1,
    }
    assert collect_multiset(SimHash().drop_near_duplicates(docs), "doc_id") == {
        (None,): 2,
        (3,): 2,
        (5,): 1,
    }


def test_handles_empty_input(no_docs):
    assert SimHash().components(no_docs).collect() == []
