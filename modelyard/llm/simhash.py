"""Near-duplicate detection with SimHash (Charikar, 2002), using exact, tiled comparison of 64-bit fingerprints.

Fingerprints are deduplicated, ordered by popcount (the number of set bits) and split into tiles. The difference in
popcount is a lower bound on Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned
before the shuffle. Each remaining pair is compared exhaustively with one XOR and one bit count in NumPy, and emits at
most one edge per fingerprint.

Popcount pruning alone would leave about half of all pairs at any scale, so tiles are built within blocking groups of
a fixed size. If a fingerprint is split into ``radius + k`` parts, every neighbour matches it on at least ``k`` parts.
Assigning it to one group per combination of ``k`` parts therefore guarantees that it shares a group with each one.

Near duplicates agree on most bits, which skews a few groups. Their members are regrouped using parts that spread the
high-variance bits evenly. A group that is still skewed just has more tiles, whose pairs are spread across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from modelyard.functions import quoted
from modelyard.llm import arrays
from modelyard.llm.components import (
    connected_components,
    map_to_components,
    to_star_edges,
)
from modelyard.llm.corpus import (
    add_arrow_columns,
    select_id_and_text,
    text_or_empty,
    make_temp_column_names,
)
from modelyard.llm.span_hashes import xxh64_of_spans
from modelyard.llm.words import WordIndex
from modelyard.operators.joins import Lookup
from modelyard.storage import materialize, materialize_with_metric

FINGERPRINT_BITS = 64
_MAX_MATCHING_PARTS = 4
# A group is skewed above this multiple of its target size. Sampling only chooses among masks that are all exact.
_SKEW_FACTOR = 4
_SKEW_SAMPLE_SIZE = 1 << 15
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints are within a Hamming distance of ``radius``.

    A tile holds about ``tile_prints`` fingerprints and a group about ``group_tiles`` tiles; neither affects the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_prints: int = 512
    group_tiles: int = 16

    def fingerprints(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``fingerprint``, a long holding the bitwise majority vote of the shingles' XXH64 hashes.

        Words are lowercased (ASCII only) and joined with spaces to form shingles, and every occurrence of a shingle
        counts. A text shorter than the shingle width forms a single shingle. A text that is null or has no words gets
        fingerprint 0, and tied bits are 0.
        """
        compute = partial(
            _compute_fingerprints, width=self.shingle_words, seed=self.seed
        )
        return add_arrow_columns(
            docs, compute, "fingerprint long", text_or_empty(text_col)
        )

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (in rows) for each input row.

        ``component_id`` is the smallest id in the component, or null if all its ids are null. Rows are matched on text
        alone, so ids may be duplicated or null, and all rows without words form one component. Empty input gives empty
        output. Other input columns are dropped.
        """
        fingerprints = materialize(
            self.fingerprints(select_id_and_text(docs, id_col, text_col)).drop("text")
        )
        components = connected_components(self.links(fingerprints))
        members = map_to_components(
            fingerprints.withColumn("component", col("fingerprint")),
            "component",
            components,
        )
        stats = members.groupBy("component").agg(
            F.min("doc_id").alias("smallest"), F.count("*").alias("rows")
        )
        with_stats = Lookup.of(stats.filter("rows > 1")).attach(members, ["component"])
        component_exprs = [
            "coalesce(smallest, doc_id) AS component_id",
            "coalesce(rows, 1) AS component_size",
        ]
        return with_stats.selectExpr("doc_id", "fingerprint", *component_exprs)

    def drop_near_duplicates(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep the rows whose id is null or not connected to a smaller id, preserving all columns."""
        [duplicate_col] = make_temp_column_names(docs, "loser")
        duplicates = (
            self.components(docs, id_col, text_col)
            .filter("doc_id != component_id")
            .select(col("doc_id").alias(duplicate_col))
        )
        return docs.join(
            Lookup.of(duplicates.distinct()).hinted(),
            col(quoted(id_col)) == col(duplicate_col),
            "left_anti",
        )

    def links(self, df: DataFrame) -> DataFrame:
        """Return ``fingerprint`` edges (``a``, ``b``) that give the same components as all pairs within the radius."""
        return self.tile_pairs(df).mapInArrow(
            partial(_compare_tiles, radius=self.radius), "a long, b long"
        )

    def tile_pairs(self, df: DataFrame) -> DataFrame:
        """Return one row per candidate tile pair, with the fingerprints of both tiles."""
        fingerprints, count = materialize_with_metric(
            df.select("fingerprint").distinct()
        )
        grouped = self._grouped(
            fingerprints, count, _build_blocking_masks(self.radius, count / self._room)
        )
        tiles = materialize(self._tiles(self._regroup_crowds(grouped)))
        candidate_tile = explode(sequence("tile", "last_partner")).alias("tile")
        replicated_tiles = tiles.select(
            "group", candidate_tile, col("prints").alias("others")
        )
        return replicated_tiles.join(tiles.hint("merge"), ["group", "tile"]).select(
            "prints", "others"
        )

    @property
    def _room(self) -> int:
        return self.tile_prints * self.group_tiles

    def _grouped(
        self, fingerprints: DataFrame, count: int, masks: Sequence[int]
    ) -> DataFrame:
        """Assign each of the ``count`` distinct fingerprints a ``group`` per mask by hashing its masked bits."""
        n_groups = max(1, math.ceil(len(masks) * count / self._room))
        value = col("fingerprint")
        groups = array(
            *(
                pmod(xxhash64(lit(mask), value.bitwiseAND(mask)), n_groups)
                for mask in masks
            )
        )
        return fingerprints.withColumn("group", explode(array_distinct(groups)))

    def _regroup_crowds(self, grouped: DataFrame) -> DataFrame:
        """Replace skewed groups with new groups that have negative ids, if this lowers the estimated comparison count.

        Neighbours that shared a skewed group are both regrouped, so they still share a group under one of the new masks.
        """
        skewed_sizes = (
            grouped.groupBy("group")
            .count()
            .filter(col("count") > _SKEW_FACTOR * self._room)
        )
        skewed_groups, n_comparisons = materialize_with_metric(
            skewed_sizes, F.sum(F.pow("count", 2))
        )
        if not n_comparisons:
            return grouped
        flagged = Lookup.of(skewed_groups).attach(grouped, ["group"])
        skewed, count = materialize_with_metric(
            flagged.filter("count IS NOT NULL").select("fingerprint").distinct()
        )
        sample = (
            skewed.orderBy(xxhash64("fingerprint"))
            .limit(_SKEW_SAMPLE_SIZE)
            .toArrow()["fingerprint"]
            .to_numpy()
        )

        def estimate_comparisons(masks: Sequence[int]) -> float:
            return count * sum(
                self._room + count * _collision_rate(sample & mask) for mask in masks
            )

        masks = min(_iter_balanced_masks(sample, self.radius), key=estimate_comparisons)
        if estimate_comparisons(masks) >= n_comparisons:
            return grouped
        regrouped = self._grouped(skewed, count, masks).withColumn(
            "group", -1 - col("group")
        )
        return flagged.filter("count IS NULL").drop("count").unionByName(regrouped)

    def _tiles(self, grouped: DataFrame) -> DataFrame:
        """Return ``group``, ``tile``, ``prints`` and ``last_partner``, the last tile within the radius by popcount."""
        with_popcount = grouped.withColumn("ones", bit_count("fingerprint"))

        # Each window partition has at most 65 rows, one per popcount.
        popcount_window = Window.partitionBy("group").orderBy("ones")
        offset_cols = {
            "before": F.sum("count").over(popcount_window) - col("count"),
            "reach": F.sum("count").over(
                popcount_window.rangeBetween(Window.unboundedPreceding, self.radius)
            ),
        }
        offset_lookup = Lookup.of(
            with_popcount.groupBy("group", "ones").count().withColumns(offset_cols)
        )
        tile = expr(
            f"(before + pmod(xxhash64(fingerprint), count)) div {self.tile_prints} AS tile"
        )
        last_candidate_tile = expr(
            f"(max(reach) - 1) div {self.tile_prints} AS last_partner"
        )
        tiled = offset_lookup.attach(with_popcount, ["group", "ones"]).select(
            "group", tile, "fingerprint", "reach"
        )
        by_tile = tiled.repartition("group", "tile").groupBy("group", "tile")
        return by_tile.agg(
            collect_list("fingerprint").alias("prints"), last_candidate_tile
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["prints"], batch["others"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            if len(matches):
                yield to_star_edges(
                    left[matches // len(right)].view(np.int64),
                    right[matches % len(right)].view(np.int64),
                )


def _compute_fingerprints(
    texts: pa.LargeBinaryArray, width: int, seed: int
) -> dict[str, np.ndarray]:
    hashes, text_ids = _shingle_hashes(WordIndex(texts, lower_case=True), width, seed)
    # Building a histogram per byte takes an eighth of the steps needed to count each bit.
    bin_offsets = text_ids.astype(np.int64) * 256
    lanes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + lane, minlength=256 * len(texts)).reshape(-1, 256)
        for lane in lanes
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    majority = 2 * bit_counts > np.bincount(text_ids, minlength=len(texts))[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _shingle_hashes(
    words: WordIndex, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle."""
    widths = np.clip(words.counts, 1, width)
    starts = arrays.concatenate_ranges(words.bounds[:-1], words.counts - widths + 1)
    text_ids, (data, offsets) = words.text_of[starts], arrays.get_data_and_offsets(
        words.spaced
    )
    return (
        xxh64_of_spans(
            data, offsets[starts], offsets[starts + widths[text_ids]] - 1, seed
        ),
        text_ids,
    )


def _build_blocking_masks(radius: int, n_groups: float) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within the radius match under at least one.

    More parts give wider masks, which distinguish more groups, but also more masks. Uses the number of parts with the
    fewest estimated comparisons.
    """

    def estimate_comparisons(n_matching: int) -> float:
        n_parts = radius + n_matching
        return math.comb(n_parts, n_matching) * max(
            1.0, n_groups / 2 ** (n_matching * (FINGERPRINT_BITS // n_parts))
        )

    n_matching = min(range(1, _MAX_MATCHING_PARTS + 1), key=estimate_comparisons)
    return _combine_part_masks(
        np.array_split(np.arange(FINGERPRINT_BITS), radius + n_matching), n_matching
    )


def _iter_balanced_masks(sample: np.ndarray, radius: int) -> Iterator[list[int]]:
    """Yield masks for each number of matching parts, assigning bits to parts round-robin by descending variance."""
    bit_frequencies = (sample[:, None] >> np.arange(FINGERPRINT_BITS) & 1).mean(axis=0)
    bits_by_variance = np.argsort(np.abs(bit_frequencies - 0.5), kind="stable")
    for n_matching in range(1, _MAX_MATCHING_PARTS + 1):
        n_parts = radius + n_matching
        yield _combine_part_masks(
            [bits_by_variance[part::n_parts] for part in range(n_parts)], n_matching
        )


def _combine_part_masks(
    bits_by_part: Sequence[np.ndarray], n_matching: int
) -> list[int]:
    part_masks = [np.bitwise_or.reduce(1 << bits) for bits in bits_by_part]
    return [
        int(np.bitwise_or.reduce(subset))
        for subset in combinations(part_masks, n_matching)
    ]


def _collision_rate(values: np.ndarray) -> float:
    counts = np.unique_counts(values).counts
    return float(counts @ (counts - 1)) / (len(values) * (len(values) - 1))
