from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import length, spark_partition_id

from modelyard.llm.exact import mark_exact_duplicates, md5_bytes
from modelyard.llm.jobs import EXACT_DUPLICATES_SQL, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    with_clashing_columns,
    split_words,
)

RESULT_COLUMNS = ["keep_id", "group_size", "kept"]
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        texts.items(), key=lambda row: (-len(row[1] or ""), row[0])
    ):
        groups["".join(split_words(text))].append(doc_id)
    return {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }


def test_sample_matches_reference_sql_without_python_udfs(
    spark, small_dir, sample_texts, capsys
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    result_df = find_exact_duplicates(spark, small_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )
    digests = {
        doc_id: sha256("".join(split_words(text)).encode()).hexdigest()
        for doc_id, text in sample_texts.items()
    }
    assert collect_by_id(result_df, "text_sha256") == digests


def test_handles_edge_case_texts(odd_docs):
    docs = with_clashing_columns(odd_docs, "kept", "hash", "content")
    marked_df = mark_exact_duplicates(docs)
    assert collect_by_id(marked_df, *RESULT_COLUMNS) == reference_duplicate_groups(
        dict(enumerate(EDGE_CASE_TEXTS))
    )
    assert marked_df.columns == [*docs.columns, "keep_id", "group_size"]


@pytest.mark.parametrize("fingerprint", [md5_bytes, length], ids=["md5", "colliding"])
def test_handles_skewed_groups_and_hash_collisions(spark, fingerprint):
    texts = {n: ("ab", "cd", f"e{n % 170}")[n % 3] + " " * (n % 7) for n in range(3000)}
    marked_df = mark_exact_duplicates(
        documents(spark, texts.items()), fingerprint=fingerprint
    )
    assert collect_by_id(marked_df, *RESULT_COLUMNS) == reference_duplicate_groups(
        texts
    )


def test_small_group_of_long_duplicates_is_spread_across_partitions(spark):
    texts = {n: "long " * 60_000 if n < 40 else f"short{n}" for n in range(3000)}
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    try:
        marked_df = mark_exact_duplicates(documents(spark, texts.items())).withColumn(
            "task", spark_partition_id()
        )
        actual = collect_by_id(marked_df, *RESULT_COLUMNS, "task")
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    assert {
        doc_id: row[:-1] for doc_id, row in actual.items()
    } == reference_duplicate_groups(texts)
    assert len({actual[doc_id][-1] for doc_id in range(40)}) > 3


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, doc_id):
    docs = documents(
        spark,
        [(doc_id, "flood")] * 1500 + [(n, f"text{n // 2}") for n in range(10, 3010)],
    )
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    try:
        rows = (
            mark_exact_duplicates(docs)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    hot_key_rows = [row for row in rows if row.text == "flood"]
    assert Counter((row.keep_id, row.group_size, row.kept) for row in hot_key_rows) == {
        (doc_id, 1500, True): 1,
        (doc_id, 1500, False): 1499,
    }
    assert len({row.task for row in hot_key_rows}) >= 3
    assert sorted(
        row.doc_id for row in rows if row.kept and row.text != "flood"
    ) == list(range(10, 3010, 2))


@pytest.mark.parametrize("copies", [2, 500])
def test_handles_null_ids_and_duplicate_rows(spark, copies):
    docs = documents(spark, [(None, "a"), (5, "a"), (None, "b")] * copies)
    assert collect_multiset(mark_exact_duplicates(docs), "doc_id", *RESULT_COLUMNS) == {
        (5, 5, 2 * copies, True): 1,
        (5, 5, 2 * copies, False): copies - 1,
        (None, 5, 2 * copies, False): copies,
        (None, None, copies, True): 1,
        (None, None, copies, False): copies - 1,
    }


def test_handles_empty_input(no_docs):
    assert mark_exact_duplicates(no_docs).collect() == []
