"""Hash-partition the n-grams of a corpus and join per-key results back to the documents.

Documents are hash-partitioned into blocks. Each block explodes and pre-aggregates its n-grams, then sends each bucket
one payload of sorted keys, so even the most frequent n-gram produces only one entry per block. A bucket responds with
one value per entry in request order, so responses need no keys. They are then joined to the requesting block.

Block assignment depends only on row content, and payloads are sorted, so a task retried on another executor sends the
same keys in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from modelyard.llm import arrays, parcels
from modelyard.llm.corpus import (
    add_arrow_columns,
    estimate_num_blocks,
    group_round_robin,
    select_id_and_text,
    text_bytes,
)
from modelyard.llm.workers import release_memory

PAYLOAD_SCHEMA = "bucket int, block int, parcel binary"
BLOCKS_PER_COHORT = 4096

Combiner = Callable[["Entries"], Sequence[np.ndarray]]


@dataclass(frozen=True)
class TextBlocks:
    """Rows of ``block``, ``doc_id`` and compressed ``text``, with the total text size and the number of blocks."""

    rows: DataFrame
    text_bytes: int
    count: int

    @classmethod
    def of(cls, docs: DataFrame, key: str, text: str, scale: float = 1.0) -> TextBlocks:
        """Hash-partition documents into blocks holding ``scale`` times the default amount of text."""
        texts = select_id_and_text(docs, key, text)
        total_bytes = text_bytes(texts)
        num_blocks = estimate_num_blocks(docs.sparkSession, total_bytes / scale)
        with_block = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
        )
        return cls(
            add_arrow_columns(
                with_block, _compress, "text binary", col("text"), repeatable=True
            ),
            total_bytes,
            num_blocks,
        )

    def explode(
        self, extract_entries: Callable[[pa.Array], Sequence[np.ndarray]], buckets: int
    ) -> DataFrame:
        """Partition each block's entries into rows of ``bucket``, ``block`` and ``parcel``.

        ``extract_entries`` maps a block's texts to sorted, distinct 64-bit keys, followed by integer value columns.
        """

        def explode_block(block: pa.Table) -> pa.Table:
            release_memory()
            keys, *values = extract_entries(parcels.decompress_texts(block["text"]))
            return _partition_entries(keys, values, buckets, block["block"][0])

        return group_round_robin(self.rows, "block").applyInArrow(
            explode_block, PAYLOAD_SCHEMA
        )

    def join(
        self,
        responses: DataFrame,
        finalize: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``finalize`` with each block's rows and one response value for each key the block sent."""

        def finalize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            release_memory()
            (values,), _ = parcels.unpack(
                block_responses.sort_by("bucket")["parcel"], 1
            )
            return finalize(
                pa.table(
                    {
                        "doc_id": block["doc_id"],
                        "text": parcels.decompress_texts(block["text"]),
                    }
                ),
                values,
            )

        cogrouped = group_round_robin(self.rows, "block").cogroup(
            group_round_robin(responses, "block")
        )
        return cogrouped.applyInArrow(finalize_block, schema)


def _add_up(entries: Entries) -> list[np.ndarray]:
    return [entries.sum_by_key(values) for values in entries.values]


@dataclass(frozen=True)
class ShufflePlan:
    """Routes key counts from blocks to buckets, and responses back to blocks.

    A hot key is sent by every block. With very many blocks, they are therefore grouped into cohorts and send to their
    cohort's combiners, each of which pre-aggregates a range of buckets. A combiner receives one payload per block in
    its cohort and a bucket receives one per cohort, which avoids tiny payloads at any scale.
    """

    from_blocks: DataFrame
    cohorts: int
    buckets: int
    n_values: int

    @classmethod
    def of(
        cls,
        blocks: TextBlocks,
        extract_entries: Callable[[pa.Array], Sequence[np.ndarray]],
        min_buckets: int,
        n_values: int = 1,
    ) -> ShufflePlan:
        num_cohorts = math.ceil(blocks.count / BLOCKS_PER_COHORT)
        combiners_per_cohort = math.ceil(min_buckets / num_cohorts)
        requests = blocks.explode(extract_entries, combiners_per_cohort).withColumn(
            "cohort", col("block") % num_cohorts
        )
        return cls(requests, num_cohorts, combiners_per_cohort * num_cohorts, n_values)

    def to_buckets(self, combine: Combiner = _add_up) -> DataFrame:
        """Return the payloads routed to the buckets. ``combine`` computes the per-key values a combiner forwards."""
        if self.cohorts == 1:
            return self.from_blocks.drop("cohort")
        return combine_and_rebucket(
            self.from_blocks, self.buckets, self.n_values, combine
        )

    def to_blocks(self, responses: DataFrame) -> DataFrame:
        if self.cohorts == 1:
            return responses
        n_values = self.n_values

        def route_responses(requests: pa.Table, bucket_responses: pa.Table) -> pa.Table:
            (values_by_key,), _ = parcels.unpack(
                bucket_responses.sort_by("source")["parcel"], 1
            )
            return Entries(requests, n_values).answer(values_by_key)

        combiner_id = expr(f"int(bucket div {self.cohorts}) AS bucket")
        rekeyed = responses.select(
            combiner_id,
            col("block").alias("cohort"),
            col("bucket").alias("source"),
            "parcel",
        )
        cogrouped = self.from_blocks.groupBy("bucket", "cohort").cogroup(
            rekeyed.groupBy("bucket", "cohort")
        )
        return cogrouped.applyInArrow(route_responses, PAYLOAD_SCHEMA)


def combine_and_rebucket(
    payloads: DataFrame, buckets: int, n_values: int = 1, combine: Combiner = _add_up
) -> DataFrame:
    """Combine the payloads of each ``bucket`` and ``cohort``, and repartition the result into ``buckets`` buckets."""

    def combine_and_partition(group: pa.Table) -> pa.Table:
        entries = Entries(group, n_values)
        return _partition_entries(
            entries.keys, combine(entries), buckets, group["cohort"][0]
        )

    return payloads.groupBy("bucket", "cohort").applyInArrow(
        combine_and_partition, PAYLOAD_SCHEMA
    )


def _partition_entries(
    keys: np.ndarray, values: Sequence[np.ndarray], buckets: int, source_id: pa.Scalar
) -> pa.Table:
    offsets = arrays.find_run_offsets(
        bucket_ids := arrays.assign_buckets(keys, buckets)
    )
    source_ids = pa.repeat(source_id, len(offsets) - 1)
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": source_ids,
            "parcel": pack_entries(keys, values, offsets),
        }
    )


def _compress(texts: pa.Array) -> dict[str, pa.Array]:
    """Compress texts with Zstandard, which shrinks them by a third more than the fast shuffle codec."""
    return {"text": parcels.compress_texts(texts, level=3)}


def pack_entries(
    keys: np.ndarray, values: Sequence[np.ndarray], offsets: np.ndarray
) -> pa.Array:
    return parcels.pack([parcels.delta_encode(keys, offsets), *values], offsets)


class Entries:
    """The decoded entries of one bucket's payloads, grouped by key."""

    def __init__(self, bucket: pa.Table, n_values: int) -> None:
        release_memory()
        self._bucket = bucket
        (deltas, *self.values), self._parcel_bounds = parcels.unpack(
            bucket["parcel"], 1 + n_values
        )
        keys = parcels.delta_decode(deltas, self._parcel_bounds)
        # Keys in a bucket share their high bits. Rebase and shift them so the fast sort has enough distinguishing bits.
        rebased_keys = keys - keys.min() if len(keys) else keys
        self._order = arrays.argsort_hashes(
            rebased_keys
            << np.uint64(64 - int(rebased_keys.max(initial=1)).bit_length())
        )
        self._key_bounds = arrays.find_run_offsets(keys := keys[self._order])
        self.keys = keys[self._key_bounds[:-1]]

    def senders(self) -> np.ndarray:
        """Return the source block of each entry."""
        return np.repeat(
            self._bucket["block"].to_numpy().astype(np.int64),
            np.diff(self._parcel_bounds),
        )

    def sum_by_key(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self._order], self._key_bounds[:-1])

    def answer(self, values_by_key: np.ndarray) -> pa.Table:
        """Return the bucket's rows with each entry replaced by the value for its key."""
        responses = np.empty(len(self._order), values_by_key.dtype)
        responses[self._order] = np.repeat(values_by_key, np.diff(self._key_bounds))
        routing_keys = self._bucket.select(["bucket", "block"])
        return routing_keys.append_column(
            "parcel", parcels.pack([responses], self._parcel_bounds)
        )
