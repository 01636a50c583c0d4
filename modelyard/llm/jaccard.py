"""Near-duplicate detection: an exact Jaccard self-join on word shingles using prefix trees, then connected components.

Sets are partitioned into cells of bounded size, each indexed by one prefix tree. The join has two phases, so that a
million near duplicates cost about a million tree traversals rather than a quadratic number:

1. Sets are assigned to cells by min-hash, which co-locates most similar sets, and each cell is self-joined. Sets linked
   within a cell form a local cluster (``party``). A second, independent partitioning round (``deal``) links the local
   clusters of a component that spans many cells.
2. Prefix filtering: two similar sets must share a token in their prefixes, the rarest few tokens of each. Cells are
   coalesced into cell groups (``district``), so that a token found in many cells triggers few probes. Each local
   cluster probes every cell group in which a set of a larger component shares a prefix token, with enough remaining
   weight for their sizes. This finds all links that could still change a component.

The min-hashes only affect how much work is left for the second phase, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    md5,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from modelyard.functions import quoted
from modelyard.llm import arrays
from modelyard.llm.components import connected_components, map_to_components
from modelyard.llm.corpus import group_round_robin, make_temp_column_names
from modelyard.llm.prefix_tree import PrefixTree, TokenSets
from modelyard.llm.shingles import build_token_sets
from modelyard.llm.workers import release_memory
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import id_order, running_sum
from modelyard.storage import materialize, materialize_with_metric

_SET_COLUMNS = ("n_shingles", "tokens", "weights")
_HAS_TOKENS_FILTER = "size(tokens) > 0"
_NUM_MIN_HASHES = 2
# Cell capacity is measured in sets; a long set counts as one extra set per this many tokens.
_TOKENS_PER_SET = 1024
_CELLS_PER_GROUP = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Only A to Z are lowercased. A text shorter than one shingle is treated as a single shingle. Rows with a null id, a
    null text or no words are never linked. Rows that share an id count as one document with the union of their links.
    ``cell_sets`` is the approximate number of sets a task joins at once; it doesn't affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    cell_sets: int = 256

    def components(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

        Empty input gives empty output. Other input columns are dropped.
        """
        sets, num_cells = self._sets(docs, key, text)
        partitioned = _assign_cells(
            sets.where(_HAS_TOKENS_FILTER), num_cells, self.cell_sets
        )
        clustered = materialize(_join_within_cells(partitioned, self.percent))
        local_components = connected_components(clustered.select("doc_id", "party"))

        labelled_sets = map_to_components(
            clustered.where("deal = 0").withColumn("component_id", col("party")),
            "component_id",
            local_components,
        )
        global_components = connected_components(
            _join_across_cells(labelled_sets, self.percent, self.cell_sets)
        )
        singletons = sets.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        return map_to_components(
            map_to_components(singletons, "component_id", local_components),
            "component_id",
            global_components,
        )

    def drop_near_duplicates(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the rows whose id is null or the smallest in its component, preserving all columns."""
        [duplicate_col] = make_temp_column_names(docs, "loser")
        duplicate_ids = (
            self.components(docs, key, text)
            .where("doc_id != component_id")
            .select(col("doc_id").alias(duplicate_col))
        )
        return docs.join(
            Lookup.of(duplicate_ids).hinted(),
            col(quoted(key)) == col(duplicate_col),
            "left_anti",
        )

    def count_links(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other rows it is linked to, for each input row.

        Identical sets are deduplicated before the join, and pairs are never materialized. Unlike in ``components``, no
        probe can be skipped, so a group of distinct near duplicates costs one tree traversal per set for each cell
        the group spans.
        """
        sets, num_cells = self._sets(docs, key, text)
        sets = sets.withColumn("kind", md5(to_json(struct(*_SET_COLUMNS))))
        aggregations = [F.min("doc_id").alias("doc_id"), count("*").alias("rows")]
        distinct_sets = materialize(
            sets.where(_HAS_TOKENS_FILTER)
            .groupBy("kind", *_SET_COLUMNS)
            .agg(*aggregations)
        )
        clustered = materialize(
            _join_within_cells(
                _assign_cells(distinct_sets, num_cells, self.cell_sets).where(
                    "deal = 0"
                ),
                self.percent,
            )
        )
        clustered = _assign_cell_groups(clustered, self.cell_sets)
        candidates = _find_candidate_cell_groups(
            clustered.withColumn("rank", lit(0)), lit(True)
        )
        cogrouped = _meetings(clustered, candidates, ["kind", "rows"], self.cell_sets)
        matches = cogrouped.applyInArrow(
            _make_overlap_counter(self.percent), "kind string, found long"
        ).groupBy("kind")
        with_counts = Lookup.of(matches.agg(F.sum("found").alias("found"))).attach(
            sets, ["kind"]
        )
        shared_weight = aggregate(
            "weights", lit(0).cast("long"), lambda total, weight: total + weight
        )
        has_self_match = (100 + self.percent) * shared_weight >= 2 * self.percent * col(
            "n_shingles"
        )
        n_links = coalesce(col("found") - has_self_match.cast("long"), lit(0))
        return with_counts.select("doc_id", n_links.alias("n_links"))

    def _sets(self, docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
        """Return the materialized token sets and the number of cells needed for the non-empty ones."""
        sets = build_token_sets(docs, self.shingle_words, self.percent, key, text)
        sets, total_load = materialize_with_metric(
            sets, F.sum(when(expr(_HAS_TOKENS_FILTER), _estimate_set_load()))
        )
        return sets, max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_load / self.cell_sets),
        )


def _assign_cells(sets: DataFrame, cells: int, cell_sets: int) -> DataFrame:
    """Assign each set a ``cell`` in every round (``deal``). Skewed min-hashes are salted across dedicated cells."""
    min_hashes = arrow_udf(_min_hashes, "array<long>")("tokens", "weights")
    exploded = sets.select("*", posexplode_outer(min_hashes).alias("deal", "home"))
    salt_counts = exploded.groupBy("deal", "home").agg(
        ceil(F.sum(_estimate_set_load()) / cell_sets).alias("parts")
    )
    exploded = Lookup.of(salt_counts.where("parts > 1")).attach(
        exploded, ["deal", "home"]
    )
    key_hash = xxhash64("home", "deal")
    salt = pmod(xxhash64("doc_id", "deal"), col("parts"))
    cell = coalesce(cells + pmod(key_hash, 1 << 30) + salt, pmod(key_hash, cells))
    return exploded.select("deal", cell.cast("int").alias("cell"), *sets.columns)


def _join_within_cells(partitioned: DataFrame, percent: int) -> DataFrame:
    """Self-join each cell and add each set's local cluster id (``party``).

    One representative row per cluster also gets the cluster's total ``load`` and the union of its prefixes.
    """

    def join_cell(cell: pa.Table) -> pa.Table:
        release_memory()
        sets = TokenSets.of(cell)
        cluster_ids = cell["doc_id"].to_numpy().copy()
        for members, probes in PrefixTree(sets).matches(sets, percent):
            _merge_labels(cluster_ids, np.append(members, probes))
        _, first_rows, cluster_indices = np.unique(
            cluster_ids, return_index=True, return_inverse=True
        )
        representative_rows = first_rows[cluster_indices]
        loads = np.bincount(
            representative_rows,
            1 + np.diff(sets.bounds) / _TOKENS_PER_SET,
            len(cluster_ids),
        )
        new_columns = {
            "party": cluster_ids,
            "load": loads,
            "prefixes": _compute_prefix_tokens(sets, representative_rows, percent),
        }
        return pa.table(dict(zip(cell.column_names, cell.columns)) | new_columns)

    added_schema = "party long, load double, prefixes array<struct<token: long, early: boolean, size: long, reach: long>>"
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in partitioned.dtypes)
    return group_round_robin(partitioned, "cell", "deal").applyInArrow(
        join_cell, f"{input_schema}, {added_schema}"
    )


def _join_across_cells(residents: DataFrame, percent: int, cell_sets: int) -> DataFrame:
    """Return the pairs of components linked by cross-cell matches."""

    def link_components(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        release_memory()
        old_labels = np.append(
            build_side["component_id"].to_numpy(), probe_side["component_id"].to_numpy()
        )
        new_labels = old_labels.copy()
        for members, probes in PrefixTree(TokenSets.of(build_side)).matches(
            TokenSets.of(probe_side), percent
        ):
            _merge_labels(new_labels, np.append(members, len(build_side) + probes))
        links = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"a": links[0], "b": links[1]})

    # Components are ranked by size, and only the lower-ranked one of a pair probes the other.
    residents = _assign_cell_groups(residents, cell_sets)
    clusters = residents.where("load > 0")
    component_sizes = Lookup.of(
        clusters.groupBy("component_id").agg(F.sum(ceil("load")).alias("sets"))
    )
    ranked = component_sizes.attach(clusters, ["component_id"]).withColumn(
        "rank", struct("sets", "component_id")
    )
    candidates = _find_candidate_cell_groups(ranked, col("rank") < col("top")).where(
        "home != first_cell OR home != last_cell"
    )
    return _meetings(residents, candidates, ["component_id"], cell_sets).applyInArrow(
        link_components, "a long, b long"
    )


def _make_overlap_counter(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def count_matches(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        match_counts = np.zeros(len(probe_side), np.int64)
        row_counts = build_side["rows"].to_numpy()
        for members, probes in PrefixTree(TokenSets.of(build_side)).matches(
            TokenSets.of(probe_side), percent
        ):
            match_counts[probes] += row_counts[members].sum()
        return pa.table({"kind": probe_side["kind"], "found": match_counts})

    return count_matches


def _assign_cell_groups(residents: DataFrame, cell_sets: int) -> DataFrame:
    """Add each set's cell group (``district``): consecutive cells with the load of ``_CELLS_PER_GROUP`` full cells."""
    cell_loads = running_sum(
        residents.groupBy("cell").agg(ceil(F.sum("load")).alias("sets")),
        "sets",
        id_order("cell"),
    )
    cell_group = expr(f"sum_before div {_CELLS_PER_GROUP * cell_sets} AS district")
    return Lookup.of(cell_loads.select("cell", cell_group)).attach(residents, ["cell"])


def _meetings(
    residents: DataFrame, visits: DataFrame, columns: list[str], cell_sets: int
) -> PandasCogroupedOps:
    """Cogroup the sets of each probed cell group (build side) with the sets that probe it (probe side).

    To limit skew, a heavily probed cell group is replicated and its probes are split across the replicas.
    """
    visits = materialize(
        visits.groupBy("party", "district").agg(F.max("load").alias("load"))
    )
    replica_counts = ceil(F.sum("load") / (_CELLS_PER_GROUP * cell_sets))
    columns = [*columns, *_SET_COLUMNS]
    replica_counts = Lookup.of(
        visits.groupBy("district").agg(replica_counts.alias("copies"))
    )
    replica_id = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    build_side = residents.join(replica_counts.hinted(), "district").select(
        "district", replica_id, *columns
    )
    probe_side = replica_counts.attach(visits, ["district"]).join(
        residents.select("party", *columns), "party"
    )
    probe_side = probe_side.select(
        "district", pmod(xxhash64("party"), col("copies")), *columns
    ).toDF(*build_side.columns)
    return build_side.groupBy("district", "copy").cogroup(
        probe_side.groupBy("district", "copy")
    )


def _find_candidate_cell_groups(clusters: DataFrame, wanted: Column) -> DataFrame:
    """Return the cell groups in which each local cluster may have a match.

    ``wanted`` is a predicate on the cluster's ``rank`` and the cell group's ``top`` rank. Clusters are first filtered
    against global per-token statistics, so that a large component is never joined to its own cell groups.
    """
    postings = clusters.select(
        "party", "load", "cell", "district", "rank", inline("prefixes")
    )
    token_stats = (
        F.max("rank").alias("top"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    is_candidate = wanted & expr("reach >= smallest AND farthest >= size")
    join_keys = ["token", "early"]
    probe_postings = postings.withColumn(
        "early", explode(expr("array_distinct(array(true, NOT early))"))
    )
    probes = (
        Lookup.of(postings.groupBy(*join_keys).agg(*token_stats))
        .attach(probe_postings, join_keys)
        .where(is_candidate)
    )
    probes = (
        probes.select(*postings.columns)
        .drop("district")
        .withColumnRenamed("cell", "home")
    )
    cell_range = F.min("cell").alias("first_cell"), F.max("cell").alias("last_cell")
    return probes.join(
        postings.groupBy(*join_keys, "district").agg(*token_stats, *cell_range),
        join_keys,
    ).where(is_candidate)


def _estimate_set_load() -> Column:
    return 1 + size("tokens") / _TOKENS_PER_SET


def _min_hashes(tokens: pa.Array, weights: pa.Array) -> pa.Array:
    """Compute weighted min-hashes: one token per set and round, sampled by weight using a hash shared by all sets."""
    (tokens, offsets), weights = (
        arrays.flatten_lists(tokens),
        weights.flatten().to_numpy(),
    )
    tokens = tokens.to_numpy()
    set_ids = arrays.offsets_to_segment_ids(offsets)
    min_hashes = []
    for seed in range(_NUM_MIN_HASHES):
        uniform = ((arrays.mix64(tokens + seed) >> np.uint64(11)) + 1) / 2**53
        min_hashes.append(
            tokens[np.lexsort((-np.log(uniform) / weights, set_ids))[offsets[:-1]]]
        )
    return pa.ListArray.from_arrays(
        _NUM_MIN_HASHES * np.arange(len(offsets), dtype=np.int32),
        np.stack(min_hashes, axis=1).ravel(),
    )


def _compute_prefix_tokens(
    sets: TokenSets, representative_rows: np.ndarray, percent: int
) -> pa.Array:
    """Return the union of each local cluster's prefix tokens, stored on its representative row.

    A prefix token is one that could be the first a member shares with a similar set. The suffix weight starting at a
    token bounds the overlap, and therefore the size of a matching set (``reach``). The token is ``early`` if that
    bound is at least the set's own ``size``, as it must be in the smaller set of a matching pair.
    """
    set_ids = arrays.offsets_to_segment_ids(sets.bounds)
    cumulative_weights = arrays.lengths_to_offsets(sets.weights)
    suffix_weights = (
        cumulative_weights[sets.bounds[1:]][set_ids] - cumulative_weights[:-1]
    )
    sizes = sets.sizes[set_ids]
    max_match_sizes = (100 + percent) * suffix_weights // percent - sizes
    keys = {
        "leader": representative_rows[set_ids],
        "token": sets.tokens,
        "early": max_match_sizes >= sizes,
    }
    entries = pa.table(keys | {"size": sizes, "reach": max_match_sizes}).filter(
        100 * suffix_weights >= percent * sizes
    )
    by_token = entries.group_by(list(keys), use_threads=False)
    prefixes = by_token.aggregate([("size", "min"), ("reach", "max")]).sort_by("leader")
    offsets = np.searchsorted(
        prefixes["leader"].to_numpy(), np.arange(len(representative_rows) + 1)
    ).astype(np.int32)
    fields = [
        prefixes[name].combine_chunks()
        for name in ("token", "early", "size_min", "reach_max")
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["token", "early", "size", "reach"])
    )


def _merge_labels(labels: np.ndarray, linked_rows: np.ndarray) -> None:
    """Merge the clusters containing ``linked_rows`` in place, relabelling them with their smallest label."""
    linked_labels = labels[linked_rows]
    if (min_label := linked_labels.min()) != linked_labels.max():
        labels[np.isin(labels, linked_labels[linked_labels != min_label])] = min_label
