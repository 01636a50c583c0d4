import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import arrays, jaccard, ngrams
from modelyard.llm.components import connected_components
from modelyard.llm.jaccard import JaccardJoin
from modelyard.llm.jobs import find_near_duplicates
from modelyard.llm.prefix_tree import PrefixTree, TokenSets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    build_shingle_set,
    build_similarity_graph,
    reference_connected_components,
    with_clashing_columns,
)

TOKEN_SETS_STRATEGY = st.lists(
    st.tuples(st.frozensets(st.integers(1, 9), min_size=1), st.integers(0, 3)),
    max_size=25,
)


def reference_components(texts, width=5, threshold_percent=75):
    components = reference_connected_components(
        build_similarity_graph(texts, width, threshold_percent)
    )
    return {
        doc_id: (len(build_shingle_set(text, width)), components[doc_id])
        for doc_id, text in texts.items()
    }


def generate_borderline_texts():
    """Generate near-duplicate chains and clusters around the threshold, exact duplicates, and texts sharing a passage."""
    source_words = prose(900, 1).split()
    texts = [" ".join(source_words[start : start + 100]) for start in range(0, 800, 13)]
    texts += [
        replace_random_words(prose(120, 10 + n % 4), 1 + n % 3, n) for n in range(240)
    ]
    texts += [
        replace_random_words(prose(80, 100 + n // 2), n % 2 * 2, n) for n in range(200)
    ]
    texts += [prose(50, 2)] * 100 + [
        f"{prose(70, 3)} {prose(8 + n % 12, 1000 + n)}" for n in range(60)
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-50))


def test_sample_matches_all_pairs_reference(spark, small_dir, sample_texts):
    assert collect_by_id(
        find_near_duplicates(spark, small_dir), "n_shingles", "component_id"
    ) == reference_components(sample_texts)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(cell_sets=4), JaccardJoin(2, 90, cell_sets=16)],
    ids=["75", "90"],
)
def test_no_edges_are_lost_across_small_cells(spark, join):
    texts = generate_borderline_texts()
    actual = collect_by_id(
        join.components(documents(spark, texts.items())), "n_shingles", "component_id"
    )
    assert actual == reference_components(texts, join.shingle_words, join.percent)


def test_two_stage_shingle_shuffle_preserves_components(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(ngrams, "BLOCKS_PER_COHORT", 8)
    texts = dict(list(generate_borderline_texts().items())[:200])
    result_df = JaccardJoin().components(documents(spark, texts.items()))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == reference_components(texts)


def test_templated_texts_are_replicated_per_cell_group_not_per_cell(spark, monkeypatch):
    original_meetings = jaccard._meetings
    replica_counts = []
    rng = random.Random(0)

    def record_replica_count(indexed_df, probes_df, *args):
        replica_counts.append(probes_df.select("party", "district").distinct().count())
        return original_meetings(indexed_df, probes_df, *args)

    monkeypatch.setattr(jaccard, "_meetings", record_replica_count)
    texts = [
        " ".join(prose(8, 3 * slot + rng.randrange(3)) for slot in range(24))
        for _ in range(600)
    ]
    texts = dict(
        enumerate(
            texts
            + [
                replace_random_words(text, 5, seed)
                for seed, text in enumerate(texts[:40])
            ]
        )
    )
    result_df = JaccardJoin(cell_sets=16).components(documents(spark, texts.items()))
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == reference_components(texts)
    assert replica_counts[0] <= 6 * len(texts)


def test_link_counts_match_similarity_graph_degrees(spark):
    texts = generate_borderline_texts() | {-99: None, -98: "", -97: "one", -96: "ONE"}
    actual = collect_by_id(
        JaccardJoin(cell_sets=16).count_links(documents(spark, texts.items())),
        "n_links",
    )
    assert actual == {
        doc_id: len(neighbors)
        for doc_id, neighbors in build_similarity_graph(texts).items()
    }


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    boundary_texts = ["p q r s t u v", "p q r s t u v w", "p q r s t u v x y"]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                replace_random_words(EDGE_CASE_TEXTS[-1], 2000, 0),
                *boundary_texts,
            ]
        )
    )
    result_df = JaccardJoin().components(
        with_clashing_columns(documents(spark, texts.items()), "tokens", "component_id")
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == reference_components(texts)


def test_handles_null_ids_and_duplicate_rows(spark, as_if_huge):
    docs = documents(
        spark,
        [
            (None, "a"),
            (None, "a"),
            (3, "a"),
            (3, "a"),
            (4, "A"),
            (4, "b"),
            (5, "b"),
            (6, None),
        ],
    )
    deduplicated_df = JaccardJoin().drop_near_duplicates(docs)
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (None, "a"): 2,
        (3, "a"): 2,
        (6, None): 1,
    }


def test_handles_empty_input(no_docs):
    assert JaccardJoin().components(no_docs).collect() == []


def test_connected_components_resolves_long_chains_across_partitions(spark):
    edges = spark.range(300).selectExpr("id", "IF(id = 199, id, id + 1)")
    actual = dict(connected_components(edges, links_per_task=80).table.collect())
    assert actual == {n: 0 if n < 200 else 200 for n in range(301)}


def build_token_sets(rows):
    """Build TokenSets from (tokens, count of elements unique to the set) pairs. Token weights are 1, 2 or 3."""
    tokens = np.array(
        [token for token_set, _ in rows for token in sorted(token_set)], np.int64
    )
    sizes = np.array(
        [total_token_weight(token_set) + n_unique for token_set, n_unique in rows],
        np.int64,
    )
    return TokenSets(
        sizes,
        tokens,
        1 + tokens % 3,
        arrays.lengths_to_offsets(
            np.array([len(token_set) for token_set, _ in rows], int)
        ),
    )


def total_token_weight(tokens):
    return sum(1 + token % 3 for token in tokens)


@settings(max_examples=300, deadline=None, database=None)
@given(TOKEN_SETS_STRATEGY, TOKEN_SETS_STRATEGY, st.sampled_from([30, 75, 100]))
def test_prefix_tree_finds_each_similar_pair_once(
    indexed_sets, probe_sets, threshold_percent
):
    match_groups = PrefixTree(build_token_sets(indexed_sets)).matches(
        build_token_sets(probe_sets), threshold_percent
    )
    expected = [
        (indexed_id, probe_id)
        for indexed_id, (indexed_tokens, n_indexed_unique) in enumerate(indexed_sets)
        for probe_id, (probe_tokens, n_probe_unique) in enumerate(probe_sets)
        if 100 * total_token_weight(indexed_tokens & probe_tokens)
        >= threshold_percent
        * (
            total_token_weight(indexed_tokens | probe_tokens)
            + n_indexed_unique
            + n_probe_unique
        )
    ]
    assert (
        sorted(
            (indexed_id, probe_id)
            for indexed_ids, probe_ids in match_groups
            for indexed_id in indexed_ids
            for probe_id in probe_ids
        )
        == expected
    )
