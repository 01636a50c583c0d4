from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, reverse, when

from modelyard.llm.corpus import read_documents
from modelyard.llm.jobs import document_manifest
from modelyard.llm.manifest import MerkleManifest, proof_digest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    with_clashing_columns,
)
from tests.llm.merkle import (
    digest,
    compute_root_from_proof,
    hash_leaf,
    reference_manifest,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def assert_manifest_matches(manifest_df, rows, fan_out=16):
    entries = manifest_df.select(
        "doc_id", "source", "position", "leaf", "subroot", "root", "proof"
    ).collect()
    actual = Counter(
        (
            *entry[:-1],
            tuple((index, tuple(siblings)) for index, siblings in entry.proof),
        )
        for entry in entries
    )
    assert actual == Counter(
        (*row[:2], *rest) for row, *rest in reference_manifest(rows, fan_out)
    )


def generate_source_rows(sizes):
    sources = [f"s{size}" for size in sizes for _ in range(size)]
    return [
        (index * 7919 % 10_007 - 500, source, "en", 3, f"t{index}")
        for index, source in enumerate(sources)
    ]


def test_sample_matches_reference_merkle_tree(spark, small_dir, out):
    rows = [
        tuple(row)
        for row in read_documents(spark, small_dir)
        .select(*MerkleManifest.columns)
        .collect()
    ]
    summary_df = document_manifest(spark, small_dir, out_dir=out.root)
    assert_manifest_matches(out.read("manifest"), rows)
    proofs = {row[0]: proof for row, *_, proof in reference_manifest(rows)}
    expected = {
        doc_id: digest(sibling for _, siblings in proof for sibling in siblings)
        for doc_id, proof in proofs.items()
    }
    assert collect_by_id(summary_df, "proof_sha256") == expected


@pytest.mark.parametrize(
    "fan_out, block_levels, sizes",
    [
        (16, 3, [1, 2, 15, 16, 17, 256, 257, 4096, 4097]),
        (3, 2, [*range(1, 11), 27, 28, 82]),
        (2, 1, [5]),
    ],
)
def test_tree_shapes_match_reference_across_blocks_and_tiers(
    spark, fan_out, block_levels, sizes
):
    rows = generate_source_rows(sizes)
    manifest_df = MerkleManifest(fan_out=fan_out, block_levels=block_levels).build(
        spark.createDataFrame(rows, SCHEMA)
    )
    assert_manifest_matches(manifest_df, rows, fan_out)


def test_handles_edge_case_values_duplicate_rows_and_column_name_collisions(
    spark, as_if_huge
):
    sources = [None, "", "+", "-", "Z", "a", "～", "\U0001f642", "1:a"]
    rows = [
        (n % 5 or None, sources[n % 9], sources[n % 4], n % 3 or None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None,) * 5] * 40 + [(7, "a", "en", -1, text) for text in "xyzzy"]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "leaf", "tree", "node", "key", "digest"
    )
    manifest_df = MerkleManifest().build(docs, carry=["leaf", "node", "a.b"])
    assert_manifest_matches(manifest_df, rows)
    assert collect_multiset(manifest_df, "node", "`a.b`") == {
        ("extra", "extra"): len(rows)
    }


def test_single_leaf_equals_root_and_empty_input_returns_no_rows(spark):
    row = (1, None, None, None, "é")
    docs = spark.createDataFrame([row], SCHEMA)
    actual = (
        MerkleManifest()
        .audit(docs, {})
        .withColumn("summary", proof_digest(col("proof")))
        .first()
    )
    assert (
        actual.leaf
        == actual.subroot
        == actual.root
        == actual.folded_root
        == digest(["1:1---2:é"])
    )
    assert (actual.proof, actual.summary, actual.verified) == ([], digest([]), True)
    assert MerkleManifest().audit(docs.filter("doc_id < 0"), {}).collect() == []


def test_audit_flags_exactly_the_modified_rows(spark):
    rows = generate_source_rows([1, 17, 40])
    # Simulate corruption: set a third of the texts to null and modify another third.
    modified_text = expr(
        "CASE pmod(doc_id, 3) WHEN 0 THEN text WHEN 1 THEN upper(text) END"
    )
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("later", modified_text)
    expected = {
        row[0]: (
            compute_root_from_proof(
                hash_leaf((*row[:4], [row[4], row[4].upper(), None][row[0] % 3])), proof
            ),
            row[0] % 3 == 0,
        )
        for row, *_, proof in reference_manifest(rows)
    }
    assert (
        collect_by_id(
            MerkleManifest().audit(docs, {"text": "later"}), "folded_root", "verified"
        )
        == expected
    )


def test_verifies_row_using_only_proof_and_root(spark, out):
    manifest = MerkleManifest()
    rows = generate_source_rows([3, 20])
    saved_df = out.write(
        "shipped",
        manifest.build(spark.createDataFrame(rows, SCHEMA), carry=manifest.columns),
    )
    root = lit(reference_manifest(rows)[0][4])
    assert collect_multiset(manifest.verify(saved_df, root), "verified") == {
        (True,): 23
    }
    tampered_columns = {
        "lang": lit("de"),
        "proof": when(col("position") > 0, reverse("proof")),
    }
    for name, tampered_value in tampered_columns.items():
        assert collect_multiset(
            manifest.verify(saved_df.withColumn(name, tampered_value), root), "verified"
        ) == {(False,): 23}


def test_block_rolls_up_in_one_shuffle_and_explodes_without_join(spark, capsys):
    node_exprs = [
        "string(id % 1) AS tree",
        "id AS rank",
        "9 AS width",
        "'d' AS digest",
        "id AS origin",
    ]
    MerkleManifest()._roll_up(spark.range(9).selectExpr(node_exprs)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    MerkleManifest().build(
        spark.createDataFrame(generate_source_rows([3, 20]), SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and not any(
        node in plan for node in ("Join", "Python", "Arrow")
    )
