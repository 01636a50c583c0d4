"""Merkle manifest: a root digest for a dataset and a compact inclusion proof for each row.

A leaf's rank in base ``fan_out`` encodes its path through the tree. The high digits identify a block of bounded size,
and rows are partitioned by block. Within a block, one aggregation per low digit nests consecutive children in their
parent's struct, until the block is a single row. Block roots become the leaves of the next tier, so a group of any
size is distributed evenly and the number of tiers is logarithmic in its size.

Proofs are then propagated top-down. Each block is grouped with the proof of its root and unnested with ``transform``
and ``explode`` into one row per leaf, reading siblings from the same nested struct. No step uses a join, and all
steps run in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_insert,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from modelyard.functions import ColumnLike, as_column, quoted
from modelyard.llm.corpus import make_temp_column_names
from modelyard.operators.ordering import add_row_number, sampled_order
from modelyard.storage import materialize_with_metric

PROOF_TYPE = "array<struct<place: int, siblings: array<string>>>"
_INHERITED_COLUMNS = ("subroot", "root", "proof")


@dataclass(frozen=True)
class MerkleManifest:
    """Hashes rows by their ``columns`` into one Merkle tree per ``group``, plus a tree over the group roots.

    A block has ``fan_out ** block_levels`` leaves; ``block_levels`` doesn't affect the result.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    fan_out: int = 16
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fan-out of at least 2, and a block at least one level"
            )

    def leaf(self) -> Column:
        """Return the row digest. Each value is encoded as ``<byte length>:<text>``, and a null as ``-``."""
        values = (col(quoted(name)).cast("string") for name in self.columns)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256
        )

    def build(self, rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Build the manifest, with one output row per input row.

        Returns the key, group, ``carry`` columns, ``position`` within the group, ``leaf``, ``subroot``, ``root`` and
        ``proof``. For each level from the leaf up, the proof lists the node's child index (``place``) and its
        ``siblings``. Other columns are dropped, as are ``carry`` columns that collide with an output column name.

        Leaves are sorted by key and groups by the bytes of their names, both ascending with nulls first. Each run of
        ``fan_out`` nodes, including a shorter final run, is replaced by the SHA-256 of its concatenated hex digests
        until one node remains. Key ties are broken by leaf digest and each duplicate row gets its own position, so the
        result is independent of input order. An empty table has no root and gives an empty result.
        """
        output_columns = {
            "position": "node.rank",
            "leaf": "node.digest",
            **{name: name for name in _INHERITED_COLUMNS},
        }
        passthrough = [
            name
            for name in dict.fromkeys([self.key, self.group, *carry])
            if name not in output_columns
        ]
        tree_id = coalesce(
            concat(lit("+"), col(quoted(self.group)).cast("string")), lit("")
        )
        leaves = rows.select(
            tree_id, quoted(self.key), self.leaf(), struct(*map(quoted, passthrough))
        )

        group_tiers = self._climb(_rank_leaves(leaves))
        root_tiers = self._climb(
            _rank_leaves(
                _to_next_tier_leaves(group_tiers[-1]).select(
                    lit(""), "tree", "digest", "origin"
                )
            )
        )
        root_columns = {
            "subroot": lit(""),
            "root": col("node.digest"),
            "proof": array().cast(PROOF_TYPE),
        }
        proofs = (
            _to_next_tier_leaves(root_tiers[-1])
            .select(_node_struct())
            .withColumns(root_columns)
        )
        proofs = self._descend(root_tiers, proofs).withColumn(
            "subroot", col("node.digest")
        )
        aliased_columns = (
            col(source).alias(name) for name, source in output_columns.items()
        )
        return self._descend(group_tiers, proofs).select(
            "node.origin.*", *aliased_columns
        )

    def verify(
        self, rows: DataFrame, root: ColumnLike = "root", proof: str = "proof"
    ) -> DataFrame:
        """Add ``folded_root``, recomputed from each row and its proof, and ``verified``, true if it equals ``root``.

        Rows are checked independently, without a shuffle. A row with a null proof or root fails verification.
        """
        return _verify_proofs(rows, self.leaf(), col(quoted(proof)), as_column(root))

    def audit(self, rows: DataFrame, observed_columns: Mapping[str, str]) -> DataFrame:
        """Build the manifest from the original columns and verify a later version of the same rows against it.

        ``observed_columns`` maps original columns to the columns holding their later values. Only digests are shuffled.
        """
        [observed_leaf] = make_temp_column_names(rows, "later")
        observed_spec = replace(
            self, columns=[observed_columns.get(name, name) for name in self.columns]
        )
        manifest = self.build(
            rows.withColumn(observed_leaf, observed_spec.leaf()), carry=[observed_leaf]
        )
        return _verify_proofs(
            manifest, col(observed_leaf), col("proof"), col("root")
        ).drop(observed_leaf)

    def _climb(self, nodes: DataFrame) -> list[DataFrame]:
        """Build and materialize the tiers of blocks bottom-up. The last tier has one block per tree."""
        blocks, max_width = materialize_with_metric(
            self._roll_up(nodes), F.max("width")
        )
        return [
            blocks,
            *(self._climb(_to_next_tier_leaves(blocks)) if max_width > 1 else []),
        ]

    def _roll_up(self, nodes: DataFrame) -> DataFrame:
        """Aggregate each block into a nested ``node``, with the block's ``rank`` and its tree's ``width`` in blocks."""
        digits = {
            f"digit{level}": self._digits_from(level) % self.fan_out
            for level in range(self.block_levels)
        }
        nested = nodes.withColumns(
            {**digits, "block": self._digits_from(self.block_levels)}
        )
        nested = nested.select(
            "tree", "block", "width", *digits, _node_struct()
        ).repartition("tree", "block")
        for digit in digits:
            children = collect_list(
                struct(col(digit).cast("int").alias("place"), "node")
            )
            sorted_children = array_sort(
                children, lambda left, right: left["place"] - right["place"]
            )["node"]
            parents = nested.groupBy(nested.drop(digit, "node").columns).agg(
                sorted_children.alias("children")
            )
            # A tree already reduced to one node passes through the remaining levels unchanged.
            should_hash = col("width") > 1
            digests = col("children.digest")
            digest = when(should_hash, _combine_digests(digests)).otherwise(digests[0])
            node = struct(
                digest.alias("digest"), should_hash.alias("hashed"), "children"
            )
            parent_width = expr(f"(width + {self.fan_out - 1}) div {self.fan_out}")
            nested = parents.withColumns({"node": node, "width": parent_width}).drop(
                "children"
            )
        return nested.withColumnRenamed("block", "rank")

    def _descend(self, tiers: Sequence[DataFrame], proofs: DataFrame) -> DataFrame:
        """Propagate proofs from each ``node`` at the top of the tiers down to the leaves."""
        for blocks in reversed(tiers):
            block_proofs = proofs.select(
                "node.origin.*", struct(*_INHERITED_COLUMNS).alias("above")
            )
            unioned = (
                blocks.drop("width")
                .unionByName(block_proofs, allowMissingColumns=True)
                .repartition("tree", "rank")
            )
            merged = unioned.groupBy("tree", "rank").agg(
                *(any_value(name, True).alias(name) for name in ("node", "above"))
            )
            proofs = merged.select("node", "above.*")
            for _ in range(self.block_levels):
                children = explode(
                    transform("node.children", _prepend_proof_step)
                ).alias("child")
                proofs = proofs.select("subroot", "root", children).select(
                    "subroot", "root", "child.*"
                )
        return proofs

    def _digits_from(self, level: int) -> Column:
        return expr(f"rank div {self.fan_out**level}")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return _combine_digests(
            array_insert(step["siblings"], step["place"] + 1, digest)
        )

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return _combine_digests(flatten(proof["siblings"]))


def _verify_proofs(
    rows: DataFrame, leaf: Column, proof: Column, root: Column
) -> DataFrame:
    with_root = rows.withColumn("folded_root", compute_root_from_proof(leaf, proof))
    return with_root.withColumn(
        "verified", coalesce(col("folded_root") == root, lit(False))
    )


def _combine_digests(digests: Column) -> Column:
    return sha2(array_join(digests, ""), 256)


def _rank_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``rank`` and its tree's ``width`` to rows of (tree, key, digest, origin)."""
    # Materializing makes the generated IDs stable. They break ties, so even many identical rows can be range-partitioned.
    with_ids = leaves.toDF("tree", "key", "digest", "origin").withColumn(
        "arrival", monotonically_increasing_id()
    )
    materialized, row_count = materialize_with_metric(with_ids)
    order = sampled_order(
        materialized, ["key", "digest", "arrival"], ["tree"], row_count
    )
    return add_row_number(materialized, order, ["tree"], output="rank", total="width")


def _to_next_tier_leaves(blocks: DataFrame) -> DataFrame:
    """Convert blocks to leaves of the next tier, recording the source block in ``origin``."""
    return blocks.select(
        "tree", "rank", "width", "node.digest", struct("tree", "rank").alias("origin")
    )


def _node_struct() -> Column:
    return struct("digest", "rank", "origin").alias("node")


def _prepend_proof_step(child: Column, place: Column) -> Column:
    """Return a struct of a child of the row's ``node`` and the row's ``proof`` with that child's step prepended."""
    siblings = F.filter("node.children.digest", lambda _, index: index != place)
    extended_proof = array_prepend(
        "proof", struct(place.alias("place"), siblings.alias("siblings"))
    )
    proof = when(col("node.hashed"), extended_proof).otherwise(col("proof"))
    return struct(child.alias("node"), proof.alias("proof"))
