import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from modelyard.llm.corpus import DOCUMENTS_SCHEMA
from modelyard.llm.tokens import ID_TYPE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    replace_random_words,
    prose,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, out, tokenizer_dir
):
    clean = {doc_id: prose(100 + 20 * doc_id, doc_id) for doc_id in range(20)}
    passage = " ".join(clean[3].split()[10:70])
    suffix = prose(90, 103)
    dirty = {
        100: "12 34",
        101: clean[1].replace(" ", "\n"),
        102: replace_random_words(clean[2], 2, 0),
        103: f"{passage} {suffix}",
    }
    rows = [
        (doc_id, text, "open", "site", len(text))
        for doc_id, text in (clean | dirty).items()
    ]
    out.write("documents.parquet", spark.createDataFrame(rows, DOCUMENTS_SCHEMA))

    pieces = (
        corpus_pipeline.run(spark, out.root, out.path("stages"))
        .orderBy("doc_id", "start")
        .collect()
    )
    stage_ids = [
        set(collect_by_id(out.read(f"stages/{name}"), "text"))
        for name in list(STAGES)[:-1]
    ]
    assert stage_ids == [
        {*clean, *retained_ids}
        for retained_ids in ({101, 102, 103}, {102, 103}, {103}, {103})
    ]
    assert collect_by_id(out.read("stages/substring_dedup"), "n_chars")[103] == len(
        suffix
    )

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for doc_id, text in (clean | {103: suffix}).items():
        ids = np.frombuffer(
            b"".join(piece.token_ids for piece in pieces if piece.doc_id == doc_id),
            ID_TYPE,
        )
        assert (tokenizer.decode(ids[:-1]), ids[-1]) == (text, 0)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", {None: 1, 3: 2, 4: 1, 5: 1}),
        ("exact_dedup", {1: 1, 3: 1, 5: 1}),
        ("near_dedup", {None: 1, 1: 1, 2: 1, 3: 2, 5: 1}),
        ("substring_dedup", {None: 1, 1: 1, 2: 1, 3: 2, 5: 1}),
        ("packing", {None: 1, 1: 1, 2: 1, 3: 2, 4: 1, 5: 1}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, expected):
    text = prose(60, 0)
    rows = [
        (None, text, "open"),
        (1, None, None),
        (2, "", "open"),
        *[(3, text, None)] * 2,
        (4, text, "open"),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None) for row in [*rows, (5, EDGE_CASE_TEXTS[-1], "open")]],
        DOCUMENTS_SCHEMA,
    )
    docs = with_clashing_columns(
        docs.coalesce(2).cache(), "kept", "rejected", "n_removed", "length"
    )
    result = STAGES[name](spark, docs, "")
    assert collect_multiset(
        result.filter("start = 0") if name == "packing" else result, "doc_id"
    ) == {(doc_id,): count for doc_id, count in expected.items()}
    assert name == "packing" or result.dtypes == docs.dtypes[:5]
    assert STAGES[name](spark, docs.filter("doc_id < 0"), "").collect() == []


def test_language_id_does_not_drop_entire_unlabelled_corpus(spark, caplog):
    docs = spark.createDataFrame(
        [(n, text, None, None, 0) for n, text in enumerate([None, "12", "ba"])],
        DOCUMENTS_SCHEMA,
    )
    assert (
        collect_multiset(STAGES["language_id"](spark, docs, ""), "doc_id") == {(2,): 1}
        and "no document has" in caplog.text
    )
