"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from modelyard.operators.joins import Lookup
from modelyard.storage import Folder, materialize


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> Lookup:
    """Map each ``node`` in a two-column edge list to the smallest id in its ``component``, ignoring self-loops.

    In each iteration, tasks first contract their local edges into stars. Every node then merges into its minimum
    neighbour, itself included, which shrinks the graph. The ordering alternates between node id, which collapses a star
    in one step, and a fresh random order, which keeps iterations logarithmic in the node count even for a long chain.
    """
    # A checkpoint would inherit Spark's size estimate, whose digit count triples each iteration until planning stalls.
    work_dir = Folder.for_job(edges.sparkSession, "components")
    mappings = []
    edges = work_dir.write("edges-0", edges.toDF("a", "b").filter("a != b"))
    while n_tasks := math.ceil(edges.count() / links_per_task):
        contracted = materialize(
            edges.repartition(n_tasks).mapInArrow(
                _contract_partition_edges, "a long, b long"
            )
        )
        mappings.append(
            mapping := Lookup.of(
                _select_min_neighbours(contracted, len(mappings)).coalesce(n_tasks)
            )
        )
        edges = work_dir.write(
            f"edges-{len(mappings)}",
            map_to_components(
                map_to_components(contracted, "a", mapping), "b", mapping
            ).filter("a != b"),
        )
    return (
        _resolve_component_ids(mappings)
        if mappings
        else Lookup(edges.toDF("node", "component").limit(0), is_small=True)
    )


def map_to_components(df: DataFrame, column: str, components: Lookup) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Ids with no edges are left unchanged."""
    lookup = Lookup(components.table.toDF(column, "_component"), components.is_small)
    return (
        lookup.attach(df, [column])
        .withColumn(column, coalesce("_component", column))
        .select(*df.columns)
    )


def to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Convert edges to stars that connect each node directly to the smallest node reachable from it."""
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[roots[is_leaf]], "b": nodes[is_leaf]})


def _select_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = [
        struct(
            (xxhash64(column, lit(iteration)) if iteration % 2 else col(column)).alias(
                "ticket"
            ),
            col(column).alias("id"),
        )
        for column in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["id"].alias("component"))


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield to_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
        )


def _resolve_component_ids(mappings: list[Lookup]) -> Lookup:
    """Compose the per-iteration mappings, last (smallest) first, and label each component with its minimum node id."""
    resolved = mappings[-1]
    if len(mappings) == 1:
        return resolved
    for mapping in reversed(mappings[:-1]):
        resolved = Lookup.of(map_to_components(mapping.table, "component", resolved))
    min_ids = Lookup.of(
        resolved.table.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return Lookup.of(map_to_components(resolved.table, "component", min_ids))
