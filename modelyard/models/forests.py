"""Random forests that are trained and scored without loading the whole model into any one process.

Full-depth trees scale with the table, and Spark ML builds a forest in driver memory. Trees are therefore trained in
batches whose node count is bounded in advance by the depth and row count. Each batch is fitted on all rows, saved as a
node table, and released. On large tables the executors grow all trees and write the nodes directly
(``binned_forests``), and the result is split into batches afterwards.

Scoring regroups the stored trees into batches by their actual node counts. These are broadcast as a few flat arrays if
the whole forest is small enough. Otherwise they are shuffled to the tasks (``forest_votes``) or, if even one batch is
too large, the rows are joined to the node table one level at a time. The input rows are materialized once regardless
of the number of batches; each batch stores at most a row ID and a vote per row.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    try_divide,
)

from modelyard.models.binned import (
    SplitConfig,
    compute_bin_edges,
    prepare_tree_inputs,
    generate_tree_seeds,
)
from modelyard.models.binned_forests import NODE_SCHEMA, TreeSpec, grow_trees
from modelyard.models.forest_votes import (
    add_votes_by_cell,
    sum_tree_votes,
    flatten_nodes,
)
from modelyard.models.learners import ParamGrid, Task
from modelyard.models.trees import TrainingRows, read_nodes, with_lazy_tree_wrappers
from modelyard.operators.joins import Lookup
from modelyard.operators.reshaping import split_on_null, union_rows
from modelyard.operators.sampling import sample_n
from modelyard.session import broadcast_bytes, run_concurrently, spark_ml_tree_rows
from modelyard.storage import Folder, materialize

_Classifier = with_lazy_tree_wrappers(
    RandomForestClassifier, RandomForestClassificationModel
)
_Regressor = with_lazy_tree_wrappers(RandomForestRegressor, RandomForestRegressionModel)

_SPARK_ML_MAX_ROWS = 20_000
_NODE_BYTES = 48
# Spark ML's per-node overhead outweighs its passes over the data only for small trees. Batches with many small trees
# are split into several concurrent fits.
_FITS_PER_BATCH = 8
_MIN_TREES_PER_FIT = 32
_BATCH_NODES = 1 << 20
_ROW, _VOTES = "_row", "_votes"


@dataclass(frozen=True)
class Forest:
    """A random forest for binary classification, or regression if ``classifies`` is false. Trees grow to full depth."""

    trees: int
    depth: int
    min_split: int = 2
    max_rows: int | None = None
    """If set, train on an exact-size random sample of at most this many labelled rows."""
    classifies: bool = True
    bins: int = 32
    seed: int = 0
    batch_nodes: int = _BATCH_NODES
    """Maximum number of nodes in memory at once, unless a single tree can exceed it."""

    def fit(
        self,
        df: DataFrame,
        task: Task,
        subsets: Sequence[Column] = (),
        grid: ParamGrid = (),
    ) -> ForestModelSet:
        """Fit one forest per grid entry and subset (e.g. fold). Small forests share a batch and train concurrently."""
        spark, n_rows = df.sparkSession, df.count()
        if self.max_rows is not None and n_rows > self.max_rows:
            df = sample_n(df, self.max_rows, task.key, self.seed)
            n_rows = self.max_rows
        n_subsets = len(subsets) or 1
        members = [
            replace(self, **params) for params in grid or [{}] for _ in range(n_subsets)
        ]
        if n_rows * len(members) > spark_ml_tree_rows(spark, _SPARK_ML_MAX_ROWS):
            inputs_df = prepare_tree_inputs(df, task, subsets, self.seed)
            forests = []
            for _, group in groupby(members, key=lambda member: member.bins):
                forests += self._grow_binned(inputs_df, n_rows, list(group), n_subsets)
            return ForestModelSet(task, self.classifies, forests, self.batch_nodes)
        batches = list(_plan_fit_batches(members, n_rows, self.batch_nodes))
        max_trees = max(subforest.trees for batch in batches for _, subforest in batch)
        training_rows = TrainingRows.lay_out(
            df, n_rows, task, subsets, self.classifies, len(batches[0]), max_trees
        )
        folder = Folder.for_job(spark, "forest")
        forests = [[] for _ in members]

        def fit_subforest(member_idx: int, subforest: Forest) -> DataFrame:
            model_folder = folder.child(f"{member_idx}-{subforest.seed}")
            training_rows.fit(subforest.estimator(), member_idx % n_subsets).save(
                model_folder.root
            )
            return _build_voting_nodes(model_folder, self.classifies)

        for batch in batches:
            results = zip(
                batch,
                run_concurrently(
                    spark, [partial(fit_subforest, *entry) for entry in batch]
                ),
            )
            for member_idx, member_results in groupby(
                results, key=lambda entry: entry[0][0]
            ):
                forests[member_idx].append(
                    StoredTrees.of(
                        [nodes for _, nodes in member_results],
                        members[member_idx].depth,
                    )
                )
        return ForestModelSet(task, self.classifies, forests, self.batch_nodes)

    def _grow_binned(
        self,
        inputs_df: DataFrame,
        n_rows: int,
        members: Sequence[Forest],
        n_subsets: int,
    ) -> list[list[StoredTrees]]:
        """Train forests with the same bins in one job, then split each into batches by actual node count."""
        bin_edges = compute_bin_edges(inputs_df, n_rows, members[0].bins)
        max_features = math.ceil(
            math.sqrt(len(bin_edges)) if self.classifies else len(bin_edges) / 3
        )
        specs = [
            TreeSpec(
                SplitConfig(
                    forest.depth,
                    forest.min_leaf,
                    len(bin_edges),
                    max_features,
                    forest.bins,
                    seed,
                ),
                member_idx % n_subsets,
            )
            for member_idx, forest in enumerate(members)
            for seed in generate_tree_seeds(forest.seed, forest.trees)
        ]
        trained_nodes = grow_trees(inputs_df, n_rows, bin_edges, specs, self.classifies)
        nodes = Folder.for_job(inputs_df.sparkSession, "forest").write(
            "nodes", trained_nodes
        )
        node_counts = dict(nodes.groupBy("tree").count().collect())
        end_offsets = accumulate(forest.trees for forest in members)
        return [
            list(
                _split_by_node_count(
                    nodes,
                    node_counts,
                    range(end - forest.trees, end),
                    forest.depth,
                    self.batch_nodes,
                )
            )
            for forest, end in zip(members, end_offsets)
        ]

    def estimator(self) -> Estimator:
        """Build the Spark ML estimator for these parameters."""
        return (_Classifier if self.classifies else _Regressor)(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            # These match Spark's defaults, except that Spark would use all features for a single-tree batch.
            featureSubsetStrategy="sqrt" if self.classifies else "onethird",
            maxBins=self.bins,
            cacheNodeIds=True,
            seed=self.seed,
        )

    @property
    def min_leaf(self) -> int:
        return math.ceil(self.min_split / 2)

    def nodes_per_tree(self, n_rows: int) -> int:
        """Return the maximum node count of a tree trained on ``n_rows`` sampled rows."""
        return 2 * max(1, min(2**self.depth, n_rows // self.min_leaf)) - 1


@dataclass(frozen=True)
class StoredTrees:
    """One batch of a forest's trees, stored as a node table in which a leaf is its own child."""

    nodes: DataFrame
    n_nodes: int
    n_trees: int
    depth: int

    @classmethod
    def of(cls, node_tables: Sequence[DataFrame], depth: int) -> StoredTrees:
        """Union the node tables with unique tree IDs, and count their nodes and trees."""
        nodes = _union_with_unique_tree_ids(node_tables)
        return cls(
            nodes, *nodes.agg(count("*"), count_if(col("node") == 0)).first(), depth
        )

    @classmethod
    def merge(cls, batches: Sequence[StoredTrees]) -> StoredTrees:
        nodes, n_nodes, n_trees, depths = zip(
            *(vars(batch).values() for batch in batches)
        )
        return cls(
            _union_with_unique_tree_ids(nodes), sum(n_nodes), sum(n_trees), max(depths)
        )

    @property
    def is_small(self) -> bool:
        return self.n_nodes * _NODE_BYTES <= broadcast_bytes(self.nodes.sparkSession)

    def vote_in_place(self, df: DataFrame, task: Task, passthrough: str) -> DataFrame:
        """Return the ``passthrough`` columns and votes, materialized so that the tree broadcast can be destroyed."""
        broadcast_nodes = df.sparkSession.sparkContext.broadcast(
            flatten_nodes(self.nodes.toArrow())
        )
        depth = self.depth
        try:
            votes = (
                task.matrix()
                .then(
                    lambda block: sum_tree_votes(block, depth, *broadcast_nodes.value),
                    1,
                )
                .to_column("double")
            )
            return materialize(df.select(passthrough, votes[0].alias(_VOTES)))
        finally:
            broadcast_nodes.destroy()

    def ballots(self, df: DataFrame, task: Task) -> DataFrame:
        """Return each row's ID and the sum of this batch's votes for it."""
        if self.is_small:
            return self.vote_in_place(df, task, _ROW)
        # Every row traverses every tree, so the upper nodes are skewed join keys. The lookup salts them.
        node_lookup = Lookup(self.nodes, is_small=False)
        join_keys = ["tree", "node"]
        tree_ids = explode(
            lit([row.tree for row in self.nodes.filter("node = 0").collect()]).cast(
                "array<int>"
            )
        )
        traversal_df = df.select(
            _ROW, vector_to_array(task.vector()), tree_ids, lit(0)
        ).toDF(_ROW, "inputs", *join_keys)
        for _ in range(self.depth):
            child_expr = "IF(inputs[feature] <= threshold, left, right) AS node"
            traversal_df = materialize(
                node_lookup.attach(traversal_df, join_keys).selectExpr(
                    _ROW, "inputs", "tree", child_expr
                )
            )
        return (
            node_lookup.attach(traversal_df, join_keys)
            .groupBy(_ROW)
            .agg(F.sum("vote").alias(_VOTES))
        )


@dataclass(frozen=True)
class ForestModelSet:
    """A set of fitted forests, each stored as batches of trees."""

    task: Task
    classifies: bool
    forests: Sequence[Sequence[StoredTrees]]
    batch_nodes: int

    def predict(
        self, df: DataFrame, output: str, member: Column | None = None
    ) -> DataFrame:
        scored_df = self.probability(df, output, member)
        return (
            scored_df.withColumn(output, (col(output) > 0.5).cast("int"))
            if self.classifies
            else scored_df
        )

    def probability(
        self, df: DataFrame, output: str, member: Column | None = None
    ) -> DataFrame:
        """Like :meth:`predict`, but output the mean tree vote, which for a classifier is the probability of class 1."""
        if member is not None:
            member_indices = range(len(self.forests))
            return union_rows(
                self.only(i).probability(df.filter(member == i), output)
                for i in member_indices
            )
        max_nodes = min(
            self.batch_nodes, broadcast_bytes(df.sparkSession) // _NODE_BYTES
        )
        scored_df = _add_votes(
            df, self.task, list(_merge_batches(self.forests[0], max_nodes))
        )
        n_trees = sum(trees.n_trees for trees in self.forests[0])
        return scored_df.withColumn(output, try_divide(_VOTES, lit(n_trees))).drop(
            _VOTES
        )

    def predict_all(self, df: DataFrame, output: str) -> DataFrame:
        prediction_cols = [
            f"_member{member_idx}" for member_idx in range(len(self.forests))
        ]
        for member_idx, name in enumerate(prediction_cols):
            df = self.only(member_idx).predict(df, name)
        return df.withColumn(output, array(*prediction_cols)).drop(*prediction_cols)

    def only(self, member_idx: int) -> ForestModelSet:
        return replace(self, forests=[self.forests[member_idx]])

    def save(self, folder: Folder) -> None:
        """Save the forests and their metadata. The node tables are copied by the executors."""
        write_jobs = [
            partial(folder.write, _table_name(member_idx, batch_idx), trees.nodes)
            for member_idx, forest in enumerate(self.forests)
            for batch_idx, trees in enumerate(forest)
        ]
        run_concurrently(folder.spark, write_jobs)
        sizes = [
            [(trees.n_nodes, trees.n_trees, trees.depth) for trees in forest]
            for forest in self.forests
        ]
        metadata = {
            "classifies": self.classifies,
            "batch_nodes": self.batch_nodes,
            "nodes_trees_depth": sizes,
        }
        folder.write_json("forests.json", metadata)

    @classmethod
    def load(cls, folder: Folder, task: Task) -> ForestModelSet:
        """Load saved forests without scanning their node tables. Fails if the folder contains no saved forests."""
        metadata = folder.read_json("forests.json")

        def load_batch(
            member_idx: int, batch_idx: int, sizes: Sequence[int]
        ) -> StoredTrees:
            return StoredTrees(
                folder.read(_table_name(member_idx, batch_idx), NODE_SCHEMA), *sizes
            )

        forests = [
            [load_batch(member_idx, *entry) for entry in enumerate(batches)]
            for member_idx, batches in enumerate(metadata["nodes_trees_depth"])
        ]
        return cls(
            task,
            metadata["classifies"],
            forests,
            metadata.get("batch_nodes", _BATCH_NODES),
        )


def fit_imputer(df: DataFrame, task: Task, forest: Forest) -> ForestModelSet:
    """Fit a forest that predicts the label, using the rows where it is not null."""
    labelled_df, _ = split_on_null(df, task.label)
    return forest.fit(labelled_df, task)


def impute_by_model(
    df: DataFrame, imputer: ForestModelSet, prediction_col: str, imputed_col: str
) -> DataFrame:
    """Add the predicted label as ``prediction_col``, and the label with nulls filled from it as ``imputed_col``."""
    return imputer.predict(df, prediction_col).withColumn(
        imputed_col, coalesce(imputer.task.label, prediction_col)
    )


def _plan_fit_batches(
    members: Sequence[Forest], n_rows: int, max_nodes: int
) -> Iterator[list[tuple[int, Forest]]]:
    """Yield batches of (member index, subforest) pairs to fit. Each subforest has its own seed."""
    batch, node_budget = [], max_nodes
    for member_idx, forest in enumerate(members):
        nodes_per_tree = forest.nodes_per_tree(n_rows)
        trees_per_batch = max(1, max_nodes // nodes_per_tree)
        trees_per_fit = trees_per_batch // np.clip(
            trees_per_batch // _MIN_TREES_PER_FIT, 1, _FITS_PER_BATCH
        )
        tree_groups = np.array_split(
            range(forest.trees), math.ceil(forest.trees / trees_per_fit)
        )
        seeds = (
            np.random.default_rng(forest.seed)
            .integers(1 << 62, size=len(tree_groups))
            .tolist()
        )
        for tree_ids, seed in zip(tree_groups, seeds):
            if batch and len(tree_ids) * nodes_per_tree > node_budget:
                yield batch
                batch, node_budget = [], max_nodes
            batch.append((member_idx, replace(forest, trees=len(tree_ids), seed=seed)))
            node_budget -= len(tree_ids) * nodes_per_tree
    yield batch


def _split_by_node_count(
    nodes: DataFrame,
    node_counts: Mapping[int, int],
    tree_ids: range,
    depth: int,
    max_nodes: int,
) -> Iterator[StoredTrees]:
    """Yield batches of consecutive trees with at most ``max_nodes`` nodes, unless a single tree has more."""
    first_id, n_nodes, n_trees = tree_ids.start, 0, 0
    for tree_id in filter(node_counts.__contains__, tree_ids):
        if n_trees and n_nodes + node_counts[tree_id] > max_nodes:
            yield StoredTrees(
                nodes.filter(col("tree").between(first_id, tree_id - 1)),
                n_nodes,
                n_trees,
                depth,
            )
            first_id, n_nodes, n_trees = tree_id, 0, 0
        n_nodes = n_nodes + node_counts[tree_id]
        n_trees = n_trees + 1
    yield StoredTrees(
        nodes.filter(col("tree").between(first_id, tree_ids.stop - 1)),
        n_nodes,
        n_trees,
        depth,
    )


def _merge_batches(
    batches: Sequence[StoredTrees], max_nodes: int
) -> Iterator[StoredTrees]:
    """Merge adjacent batches up to ``max_nodes`` nodes, since training batches are sized for worst-case trees."""
    pending = []
    for trees in batches:
        if (
            pending
            and sum(batch.n_nodes for batch in pending) + trees.n_nodes > max_nodes
        ):
            yield StoredTrees.merge(pending)
            pending = []
        pending.append(trees)
    yield StoredTrees.merge(pending)


def _add_votes(
    df: DataFrame, task: Task, tree_batches: Sequence[StoredTrees]
) -> DataFrame:
    """Add a column with the sum of all tree votes. A single batch small enough to broadcast needs no shuffle."""
    if len(tree_batches) == 1 and tree_batches[0].is_small:
        return tree_batches[0].vote_in_place(df, task, "*")
    exceeds_broadcast_limit = sum(
        trees.n_nodes for trees in tree_batches
    ) * _NODE_BYTES > broadcast_bytes(df.sparkSession)
    if exceeds_broadcast_limit and all(trees.is_small for trees in tree_batches):
        depth = max(trees.depth for trees in tree_batches)
        return add_votes_by_cell(
            df, task.matrix(), [trees.nodes for trees in tree_batches], depth, _VOTES
        )
    indexed_df = materialize(df.withColumn(_ROW, monotonically_increasing_id()))
    partial_votes = union_rows(
        trees.ballots(indexed_df, task) for trees in tree_batches
    ).repartition(_ROW)
    # Each row has one partial vote per batch. Sort them so that the floating-point sum doesn't depend on arrival order.
    total = aggregate(sort_array(collect_list(_VOTES)), lit(0.0), operator.add)
    return indexed_df.join(
        partial_votes.groupBy(_ROW).agg(total.alias(_VOTES)).hint("merge"), _ROW, "left"
    ).drop(_ROW)


def _union_with_unique_tree_ids(node_tables: Sequence[DataFrame]) -> DataFrame:
    return union_rows(
        nodes.withColumn("tree", col("tree") * len(node_tables) + i)
        for i, nodes in enumerate(node_tables)
    )


def _build_voting_nodes(model_folder: Folder, classifies: bool) -> DataFrame:
    """Read a saved model's nodes, using the class 1 fraction or mean label as the vote. Skip trees with no rows."""
    vote = "try_divide(sums[1], sums[0] + sums[1])" if classifies else "prediction"
    children = (
        f"IF(feature < 0, node, {side}) AS {side}" for side in ("left", "right")
    )
    columns = [
        "tree",
        "node",
        "greatest(feature, 0) AS feature",
        "coalesce(threshold, 0) AS threshold",
        *children,
    ]
    return (
        read_nodes(model_folder, "data")
        .filter("rows > 0")
        .selectExpr(*columns, f"{vote} AS vote")
    )


def _table_name(member_idx: int, batch_idx: int) -> str:
    return f"forest-{member_idx}/batch-{batch_idx}"
