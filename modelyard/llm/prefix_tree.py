"""Exact Jaccard similarity join of the sets within a single task, using a prefix tree.

Each set is a list of weighted tokens in a global sort order. Sets with a common prefix share a path, so their overlap
with a probe is computed once per path. Probes traverse the tree in batches, and a probe is pruned from a subtree as
soon as the upper bound on its overlap falls below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from modelyard.llm import arrays

_MEMBERSHIP_CELLS = 2 << 20


@dataclass(frozen=True)
class TokenSets:
    """Sets of tokens in ascending order. A set's size includes elements unique to that set, which have no token."""

    sizes: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> TokenSets:
        (tokens, offsets), (weights, _) = (
            arrays.flatten_lists(table[name]) for name in ("tokens", "weights")
        )
        return cls(
            table["n_shingles"].to_numpy(),
            tokens.to_numpy(),
            weights.to_numpy(),
            offsets,
        )


@dataclass(frozen=True)
class _Node:
    """A path-compressed node with the sets that end at it and the pruning bounds for its subtree."""

    tokens: np.ndarray
    weights: np.ndarray
    ending: np.ndarray
    smallest_size: int
    most_remaining: int
    children: list[_Node]


class PrefixTree:
    def __init__(self, sets: TokenSets) -> None:
        self._sets = sets
        self._vocabulary, self._codes = np.unique(sets.tokens, return_inverse=True)
        self._weights = sets.weights.astype(np.float64)
        self._weight_before = arrays.lengths_to_offsets(sets.weights)
        big_endian_codes = self._codes.astype(">u4")
        sort_keys = [
            big_endian_codes[start:end].tobytes()
            for start, end in pairwise(sets.bounds)
        ]
        self._roots: list[_Node] = []
        stack = [
            (
                self._roots,
                np.array(
                    sorted(range(len(sort_keys)), key=sort_keys.__getitem__), np.int64
                ),
                0,
            )
        ]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for start, end in pairwise(
                arrays.find_run_offsets(self._codes[sets.bounds[set_ids] + depth])
            ):
                siblings.append(node := self._node(set_ids[start:end], depth))
                if start + len(node.ending) < end:
                    stack.append(
                        (
                            node.children,
                            set_ids[start + len(node.ending) : end],
                            depth + len(node.tokens),
                        )
                    )

    def matches(
        self, probes: TokenSets, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of (set indices, probe indices) in which every pair is at least ``threshold_pct`` similar.

        Each matching pair appears in exactly one group; individual pairs are never materialized.
        """
        batch_size = max(1, _MEMBERSHIP_CELLS // max(1, len(self._vocabulary)))
        for start in range(0, len(probes.sizes), batch_size):
            has_token, suffix_weights = self._membership(
                probes, probes.bounds[start : start + batch_size + 1]
            )
            for set_ids, matched in self._walk(
                has_token,
                suffix_weights,
                probes.sizes[start : start + batch_size],
                threshold_pct,
            ):
                yield set_ids, start + matched

    def _node(self, set_ids: np.ndarray, depth: int) -> _Node:
        """Build the node for sorted sets that share a prefix up to and including the token at ``depth``."""
        starts = self._sets.bounds[set_ids] + depth
        ends = self._sets.bounds[set_ids + 1]
        first = self._codes[starts[0] : ends[0]]
        last = self._codes[starts[-1] : ends[-1]]
        prefix_length = int(
            np.append(first[: len(last)] != last[: len(first)], True).argmax()
        )
        return _Node(
            tokens=first[:prefix_length],
            weights=self._weights[starts[0] : starts[0] + prefix_length],
            ending=set_ids[ends - starts == prefix_length],
            smallest_size=self._sets.sizes[set_ids].min(),
            most_remaining=(
                self._weight_before[ends] - self._weight_before[starts + prefix_length]
            ).max(),
            children=[],
        )

    def _membership(
        self, probes: TokenSets, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two vocabulary-by-probe matrices: token membership, and the probe's total weight in later tokens."""
        tokens = probes.tokens[offsets[0] : offsets[-1]]
        weights = probes.weights[offsets[0] : offsets[-1]]
        codes = np.searchsorted(self._vocabulary, tokens)
        in_vocab = np.append(self._vocabulary, -1)[codes] == tokens
        weight_matrix = np.zeros((len(self._vocabulary), len(offsets) - 1), np.int32)
        weight_matrix[
            codes[in_vocab], arrays.offsets_to_segment_ids(offsets)[in_vocab]
        ] = weights[in_vocab]
        cumulative_weights = weight_matrix.cumsum(axis=0, dtype=np.int32)
        return weight_matrix > 0, cumulative_weights[-1:] - cumulative_weights

    def _walk(
        self,
        has_token: np.ndarray,
        suffix_weights: np.ndarray,
        probe_sizes: np.ndarray,
        threshold_pct: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        def meets_threshold(
            overlap: np.ndarray, probe_ids: np.ndarray, set_size: int
        ) -> np.ndarray:
            return (100 + threshold_pct) * overlap >= threshold_pct * (
                probe_sizes[probe_ids] + set_size
            )

        all_probe_ids = np.arange(len(probe_sizes))
        initial_overlap = np.zeros(len(probe_sizes))
        stack = [(root, all_probe_ids, initial_overlap) for root in self._roots]
        while stack:
            node, probe_ids, overlap = stack.pop()
            overlap = overlap + node.weights @ has_token[node.tokens].take(
                probe_ids, axis=1
            )
            max_overlap = overlap + np.minimum(
                suffix_weights[node.tokens[-1], probe_ids], node.most_remaining
            )
            is_candidate = meets_threshold(max_overlap, probe_ids, node.smallest_size)
            if not is_candidate.any():
                continue
            probe_ids, overlap = probe_ids[is_candidate], overlap[is_candidate]
            terminal_sizes = self._sets.sizes[node.ending]
            for set_size in set(terminal_sizes.tolist()):
                if len(
                    matched := probe_ids[meets_threshold(overlap, probe_ids, set_size)]
                ):
                    yield node.ending[terminal_sizes == set_size], matched
            stack.extend((child, probe_ids, overlap) for child in node.children)
