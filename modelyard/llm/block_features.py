"""Feature vectors and weak training labels for the page block classifier."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from modelyard.llm import arrays
from modelyard.llm.markup import PARAGRAPH_CHARS, Block, Zone
from modelyard.llm.words import WordIndex

# Feature vector layout. The first three slices encode semantic markup; the rest encode page structure and content.
ARTICLE_MARKER_SLICE = slice(0, 4)
BOILERPLATE_MARKER_SLICE = slice(4, 5)
NAME_SLICE = slice(5, 37)
_TAG_SLICE = slice(37, 69)
_BLOCK_TAG_SLICE = slice(69, 133)
_SHAPE_SLICE = slice(133, 141)
_NESTING_SLICE = slice(141, 152)
WORD_SLICE = slice(152, 184)
NUM_FEATURES = 184

UNKNOWN = -1
# Per-character weights for scoring headings as title candidates, and a multiplier for those near the main text.
_TITLE_WEIGHTS = {"h1": 8, "h2": 1}
_NEAR_TITLE_WEIGHT = 6


class PageBatch:
    """The blocks of a batch of pages, flattened in page order."""

    def __init__(self, pages: Sequence[Sequence[Block]]) -> None:
        self.bounds = arrays.lengths_to_offsets(
            np.array([len(page) for page in pages], np.int64)
        )
        blocks = [block for page in pages for block in page]
        self.texts = pa.array([block.text for block in blocks], pa.large_string())
        self._paths = [block.path for block in blocks]
        self._link_shares = np.array([block.link_share for block in blocks])
        self._joints = np.array([block.joint for block in blocks], np.int64)
        self._page_of = arrays.offsets_to_segment_ids(self.bounds)
        fields = [
            (path.zone, path.depth, path.container_depth, path.container, path.article)
            for path in self._paths
        ]
        zones, self._depths, self._container_depths, containers, articles = (
            np.array(fields, np.int64).reshape(-1, 5).T
        )

        self._clutter = zones == Zone.CLUTTER
        self._chars = (
            np.array([block.unlinked_chars for block in blocks]) * ~self._clutter
        )
        self._container_chars = self._sums_by(containers, self._chars)
        self._outside = zones < self._page_maxima(zones * ~self._clutter)
        self._article, self._content = (
            zones == Zone.ARTICLE,
            (zones == Zone.CONTENT) & ~self._outside,
        )
        article_chars = self._sums_by(articles, self._chars * self._article)
        self._longest_article = self._article & (
            article_chars == self._page_maxima(article_chars)
        )

    def vectors(self) -> np.ndarray:
        """Return one feature vector per block: hashed tag path, size, position and hashed term frequencies."""
        words = WordIndex(self.texts, lower_case=True)
        path_to_id = {}
        ids = [
            path_to_id.setdefault(
                (path.names, path.tags, path.block_tag), len(path_to_id)
            )
            for path in self._paths
        ]
        vectors = np.array(
            [_encode_path(*key) for key in path_to_id], np.float32
        ).reshape(-1, NUM_FEATURES)[ids]
        markers = [
            self._longest_article,
            self._article & ~self._longest_article,
            self._content,
            self._outside,
        ]
        vectors[:, ARTICLE_MARKER_SLICE] = 2 * np.column_stack(markers)
        vectors[:, BOILERPLATE_MARKER_SLICE] = 2 * self._clutter[:, None]
        vectors[:, _SHAPE_SLICE] = self._shapes(words)
        vectors[:, _NESTING_SLICE] = self._nesting()
        num_buckets = WORD_SLICE.stop - WORD_SLICE.start
        flat_indices = words.text_of.astype(
            np.int64
        ) * num_buckets + arrays.assign_buckets(words.hashes, num_buckets)
        counts = np.bincount(
            flat_indices, minlength=len(vectors) * num_buckets
        ).reshape(-1, num_buckets)
        vectors[:, WORD_SLICE] = counts / np.maximum(words.counts, 1)[:, None]
        return vectors

    def weak_labels(self) -> np.ndarray:
        """Derive labels from the markup: 1 for article content, 0 for boilerplate, ``UNKNOWN`` for most other blocks.

        Some blocks are ambiguous: a shorter article may be a teaser or a continuation, and a heading outside the
        article may be its title.
        """
        tags = np.array([path.block_tag for path in self._paths], object)
        is_outside = self._outside & ~np.isin(tags, list(_TITLE_WEIGHTS))
        is_boilerplate = self._clutter | is_outside | (self._link_shares > 0.5)
        is_candidate = self._content | (tags == "p") & (self._chars >= PARAGRAPH_CHARS)
        in_main_container = self._container_chars == self._page_maxima(
            self._container_chars
        )
        return np.select(
            [self._longest_article, is_boilerplate, is_candidate & in_main_container],
            [1, 0, 1],
            UNKNOWN,
        )

    def _shapes(self, words: WordIndex) -> np.ndarray:
        position = np.arange(len(self._paths)) - self.bounds[self._page_of]
        blocks_per_page = np.diff(self.bounds)[self._page_of]
        return np.column_stack(
            [
                np.ones(len(position)),
                np.minimum(np.log1p(words.counts) / 4, 1.5),
                self._link_shares,
                np.isin(words.data[words.byte_bounds[1:] - 2], list(b".!?")),
                np.minimum(self._depths, 12) / 12,
                position / blocks_per_page,
                position == 0,
                position == blocks_per_page - 1,
            ]
        )

    def _nesting(self) -> np.ndarray:
        """Compute DOM nesting features for each block.

        Features are relative to adjacent blocks, the main container (the one with the most text) and the best title
        candidate.
        """
        main_index = self._best_blocks(self._container_chars)
        is_near_main = self._shares_container(main_index, levels_up=1)
        weights = (
            np.array([_TITLE_WEIGHTS.get(path.block_tag, 0) for path in self._paths])
            * self._chars
        )
        title_index = self._best_blocks(
            weights * np.where(is_near_main | self._article, _NEAR_TITLE_WEIGHT, 1)
        )
        has_title = weights[title_index] > 0
        return np.column_stack(
            [
                np.clip(self._container_depths - self._joints, 0, 2),
                np.clip(self._container_depths - np.roll(self._joints, -1), 0, 2),
                self._container_chars
                / np.maximum(self._container_chars[main_index], 1),
                self._chars / np.maximum(self._container_chars, 1),
                self._shares_container(main_index),
                is_near_main,
                np.sign(self._container_depths - self._container_depths[main_index]),
                has_title & self._shares_container(title_index),
                has_title & self._shares_container(title_index, levels_up=1),
                has_title & (np.arange(len(title_index)) == title_index),
                has_title & (np.arange(len(title_index)) < title_index),
            ]
        )

    def _shares_container(self, anchors: np.ndarray, levels_up: int = 0) -> np.ndarray:
        """Return whether each block is in the container of its page's anchor block, or its ``levels_up`` ancestor."""
        run_ids = np.cumsum(self._joints < self._container_depths[anchors] - levels_up)
        return run_ids == run_ids[anchors]

    def _best_blocks(self, scores: np.ndarray) -> np.ndarray:
        """For each block, return the index of the first highest-scoring block on its page."""
        return np.lexsort((-scores, self._page_of))[self.bounds[self._page_of]]

    def _page_maxima(self, values: np.ndarray) -> np.ndarray:
        return values[self._best_blocks(values)]

    def _sums_by(self, element_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by page and element, and return the group total for each block."""
        _, group_ids = np.unique(
            self._page_of.astype(np.int64) << 32 | element_ids, return_inverse=True
        )
        return np.bincount(group_ids, values)[group_ids]


def _encode_path(
    names: frozenset[str], tags: frozenset[str], block_tag: str
) -> np.ndarray:
    """Feature-hash a tag path. Each slice is L2-normalized so that deep nesting cannot dominate other features."""
    vector = np.zeros(NUM_FEATURES, np.float32)
    for feature_slice, terms in (
        (NAME_SLICE, names),
        (_TAG_SLICE, tags),
        (_BLOCK_TAG_SLICE, [block_tag]),
    ):
        buckets = list(
            {
                zlib.crc32(term.encode()) % (feature_slice.stop - feature_slice.start)
                for term in terms
            }
        )
        vector[feature_slice][buckets] = max(1, len(buckets)) ** -0.5
    return vector
