import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from modelyard.llm.jobs import assign_document_shards
from modelyard.llm.sharding import ShardTree
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_clashing_columns


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def reference_digests(texts):
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in contents.items()
    }


def test_sample_shards_are_balanced(spark, small_dir, sample_texts):
    sharded_df = assign_document_shards(spark, small_dir).cache()
    assert collect_by_id(sharded_df, "size", "text_crc32") == reference_digests(
        sample_texts
    )
    assignments = sharded_df.toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(16))
        and (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    )
    assert_contiguous_slots(assignments)


def test_handles_edge_case_texts_with_null_metadata(spark, odd_docs, out):
    out.write("documents.parquet", odd_docs)
    sharded_df = assign_document_shards(spark, out.root, shards=4).cache()
    assert collect_by_id(sharded_df, "size", "text_crc32") == reference_digests(
        dict(enumerate(EDGE_CASE_TEXTS))
    )
    assert_contiguous_slots(sharded_df.toPandas())


def test_splits_widest_dimension_at_weighted_median(spark):
    grid = spark.range(64).selectExpr(
        "id AS doc_id", "id % 8 AS x", "chr(97 + id div 8) AS y"
    )
    grid = grid.selectExpr("*", "IF(x < 2, 3, 1) AS size")
    sharded_df = ShardTree.fit(grid, "size", ["x", "y"], target_bytes=24).assign(grid)
    assert collect_by_id(sharded_df, "shard") == {
        n: 2 * (n % 8 >= 2) + (n // 8 >= 4) for n in range(64)
    }


def reference_shards(points, n_shards, root_widths=None, first_shard=0):
    """Assign shards using a recursive k-d tree over (id, weight, tiebreaker, coordinates) points."""
    if n_shards == 1 or not points:
        return {point[0]: first_shard for point in points}
    widths = [
        max(values) - min(values)
        for values in zip(*(coordinates for *_, coordinates in points))
    ]
    relative_widths = [
        width / (root_width or 1)
        for width, root_width in zip(widths, root_widths or widths)
    ]
    ordered = sorted(
        points,
        key=lambda point: (
            point[3][relative_widths.index(max(relative_widths))],
            point[3],
            point[2],
        ),
    )
    cum_weights = [0, *accumulate(point[1] for point in ordered)]
    split = min(
        range(len(cum_weights)),
        key=lambda i: (
            abs(cum_weights[i] - cum_weights[-1] / n_shards * (n_shards // 2)),
            -i,
        ),
    )
    left = reference_shards(
        ordered[:split], n_shards // 2, root_widths or widths, first_shard
    )
    return left | reference_shards(
        ordered[split:],
        n_shards - n_shards // 2,
        root_widths or widths,
        first_shard + n_shards // 2,
    )


def test_sharding_skewed_data_matches_reference_kd_tree(spark):
    skewed_columns = [
        "IF(id % 3 = 0, 7, id * id % 41) AS x",
        "bigint(900 / (1 + id * 7 % 200)) AS y",
    ]
    df = spark.range(1500).selectExpr(
        "id AS doc_id", *skewed_columns, "1 + id % 9 * (id % 5) AS size"
    )
    points = df.selectExpr(
        "doc_id", "size", "xxhash64(doc_id)", "array(x, y)"
    ).collect()
    assert collect_by_id(
        ShardTree.fit(df, "size", ["x", "y"], shards=11).assign(df), "shard"
    ) == reference_shards(points, 11)


def test_plan_size_estimates_do_not_grow_with_tree_depth(spark):
    df = spark.range(64).selectExpr("id AS doc_id", "1 AS size")
    deepest_level = ShardTree.fit(df, "size", ["doc_id"], shards=8).levels[-1]
    assert deepest_level.count() == 4
    assert (
        deepest_level._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1 << 20
    )


def test_hot_key_is_split_across_shards_and_written_in_slot_order(
    spark, out, as_if_huge
):
    df = spark.range(900).selectExpr(
        "id AS doc_id", "IF(id % 9 = 0, NULL, 'hot') AS source", "1 AS size"
    )
    tree = ShardTree.fit(df, "size", ["source"], shards=3)
    assignments = tree.assign(df.repartition(5)).toPandas().sort_values("slot")
    tree.write(df, out.root)
    for shard in range(3):
        written_ids = pq.read_table(out.path(f"shard={shard}"))["doc_id"].to_pylist()
        assert len(written_ids) == 300 and written_ids == list(
            assignments[assignments.shard == shard].doc_id
        )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, float("nan"), -5),
        (2, float("inf"), 4),
        *[(3, 1.0, 1)] * 4,
    ]
    df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, place double, size int"),
        "shard",
        "cargo",
    )
    result = ShardTree.fit(df, "size", ["place", "a.b"], shards=2).assign(df).toPandas()
    assert (
        len(result) == 7
        and set(result[result.doc_id == 3].shard) == {0}
        and result[result.doc_id == 2].shard.all()
    )
    assert_contiguous_slots(result)


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "id AS size")
    assert (
        ShardTree.fit(empty_df, "size", ["doc_id"], shards=2).assign(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and"):
        ShardTree.fit(empty_df, "size", ["doc_id"], shards=0)
