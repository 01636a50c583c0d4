"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size depends on the
sequence length rather than the corpus size. The plan assigns lengths to sequences and offsets. Pieces are ranked
within each length and joined to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from modelyard.functions import quoted
from modelyard.llm.corpus import flatten_struct, make_temp_column_names
from modelyard.llm.tokens import ID_TYPE
from modelyard.operators.ordering import add_row_number, sampled_order
from modelyard.storage import materialize, create_small_table

_ID_BYTES = ID_TYPE.itemsize
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, abreast long, first_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    ids: str = "token_ids",
) -> DataFrame:
    """Append ``end_id`` to each document and split it into full sequences and at most one shorter piece.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``token_ids``; other columns are dropped.
    A document with null or empty token IDs yields one single-token piece. Rows with null or duplicate keys are kept.
    """
    end_token = lit(end_id.to_bytes(_ID_BYTES, "little"))
    terminated = docs.select(
        col(quoted(key)).alias("doc_id"),
        coalesce(concat(quoted(ids), end_token), end_token).alias("ids"),
    )
    num_tokens = expr(f"octet_length(ids) div {_ID_BYTES}")
    pieces = transform(
        sequence(lit(1), octet_length("ids"), lit(_ID_BYTES * capacity)),
        lambda first_byte: substring("ids", first_byte, lit(_ID_BYTES * capacity)),
    )
    return terminated.select(
        "doc_id",
        num_tokens.alias("doc_tokens"),
        posexplode(pieces).alias("piece", "token_ids"),
    ).select(
        "doc_id",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"octet_length(token_ids) div {_ID_BYTES}").alias("length"),
        "doc_tokens",
        "token_ids",
    )


def pack(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Add ``sequence_id``, contiguous from 0, and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Pieces of equal length are assigned in order of a hash of ``keys``, which mixes the corpus. Every row gets its own
    slot, even if its keys are null or duplicated. Empty input gives an empty result, and input columns that collide
    with an output column name are overwritten.
    """
    [struct_col] = make_temp_column_names(pieces, "placed")
    sort_hash = xxhash64(*map(quoted, keys)).alias("ticket")
    materialized = materialize(
        pieces.select(col("length").cast("long"), sort_hash, struct("*").alias("piece"))
    )
    histogram = dict(
        materialized.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    order = sampled_order(
        materialized, ["ticket"], ["length"], rows=sum(histogram.values())
    )
    ranked = add_row_number(materialized, order, ["length"], output="rank")
    placements = create_small_table(
        pieces.sparkSession,
        list(_plan_placements(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )
    joined = ranked.join(broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    piece = col("piece").withField(
        "sequence_id", expr("first_sequence + (rank - first_rank) div abreast")
    )
    piece = piece.withField(
        "offset", expr("first_offset + (rank - first_rank) % abreast * length")
    )
    return flatten_struct(joined.select(piece.alias(struct_col)), struct_col)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``token_ids`` padded to ``capacity``, ``n_tokens``, and the pieces' ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        pieces["token_ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return packed.groupBy("sequence_id").agg(
        rpad(
            token_ids, _ID_BYTES * capacity, lit(pad_id.to_bytes(_ID_BYTES, "little"))
        ).alias("token_ids"),
        F.sum("length").alias("n_tokens"),
        pieces["offset"].alias("offsets"),
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (a multiset of lengths for one sequence) and the number of sequences that use it.

    A pattern starts with the longest remaining piece and adds the remaining lengths that best fill the free space.
    It is repeated until too few pieces of one length remain, which at least halves the count of that length and
    leaves it below ``capacity``. This bounds the number of patterns at about ``capacity * log2(capacity)``.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum within ``capacity``, preferring those listed first.

    Bit ``s`` of ``reachable`` is set if the lengths tried so far can sum to ``s``. Each length's count is split into
    groups of 1, 2, 4 and so on (binary decomposition), from which any count can be formed.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    groups = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            groups.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            count = count - group_size
            group_size = 2 * group_size

    selected = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(groups):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the assigned rank range and the starting sequence and offset for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, pieces_per_sequence in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + pieces_per_sequence * repeats,
                "abreast": pieces_per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += pieces_per_sequence * repeats
            offset += pieces_per_sequence * length
        sequence_id += repeats
