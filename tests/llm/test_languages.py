import re

import pytest
import zstandard
from pyspark.sql.functions import col, crc32, lit, when

from modelyard.llm.corpus import read_documents
from modelyard.llm.jobs import predict_document_languages
from modelyard.llm.languages import _ZSTD_PARAMS, LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_id,
    documents,
    prose,
    read_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(prose(50, seed), "open") for seed in range(40)] * 2 + [
        (closed(50, seed), "closed") for seed in range(40)
    ]
    rows += [(None, "null"), ("123", "digits"), (prose(80, 0), None)]
    return LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))


def closed(n_words, seed):
    """Generate text in a second synthetic language that uses different consonants."""
    return prose(n_words, seed).translate(str.maketrans("bdfgklmnpr", "chjqstvwxz"))


def test_held_out_documents_are_classified_accurately(spark, small_dir):
    predictions = (
        predict_document_languages(spark, small_dir)
        .join(read_documents(spark, small_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == 1000
        and 200 < len(held_out) < 300
        and predictions.score.between(0, 1).all()
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and held_out.rejected.mean() < 0.05


def test_held_out_labels_do_not_leak_into_predictions(spark, tiny_dir, out):
    masked_lang = when(crc32(col("doc_id").cast("string")) % 4 == 2, "wrong").otherwise(
        col("lang")
    )
    out.write(
        "documents.parquet",
        read_documents(spark, tiny_dir).withColumn("lang", masked_lang).repartition(3),
    )
    actual, expected = (
        sorted(predict_document_languages(spark, data_dir).collect())
        for data_dir in (out.root, tiny_dir)
    )
    assert actual == expected


def test_handles_edge_case_texts(model, odd_docs):
    assert list(model.dictionaries) == ["open", "closed"]
    actual = collect_by_id(
        model.predict(with_clashing_columns(odd_docs, "score", "rejected")),
        "lang_pred",
        "score",
        "rejected",
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (actual[doc_id] == ("und", 0, True)) != any(map(str.isalpha, text or ""))
    assert actual[len(EDGE_CASE_TEXTS) - 1][::2] == ("open", False)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, model):
    texts = [
        f"{prose(2000, 90)} {closed(20_000, 91)}",
        f"{prose(5000, 92)} {closed(5000, 92)}",
        "y",
    ]
    actual = collect_by_id(
        model.predict(documents(spark, enumerate(texts))),
        "lang_pred",
        "rejected",
        "score",
    )
    assert (
        actual[0][:2] == ("closed", False)
        and actual[1][1]
        and actual[2] == ("open", True, 0)
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, model, no_docs):
    docs = documents(spark, [(None, closed(50, 99)), *[(1, prose(50, 99))] * 2])
    assert collect_multiset(model.predict(docs), "doc_id", "lang_pred") == {
        (None, "closed"): 1,
        (1, "open"): 2,
    }
    assert model.predict(no_docs).collect() == []
    empty_model = LanguageModel.fit(no_docs.withColumn("lang", lit("none")))
    assert collect_multiset(
        empty_model.predict(docs), "lang_pred", "score", "rejected"
    ) == {("und", 0, True): 3}


def test_fits_single_language_from_heavily_duplicated_text(spark):
    duplicates_df = spark.range(20_000).select(
        lit(prose(60, 0)).alias("text"), lit("open").alias("lang")
    )
    assert collect_multiset(
        LanguageModel.fit(duplicates_df).predict(duplicates_df.limit(1)),
        "lang_pred",
        "rejected",
    ) == {("open", False): 1}


def test_model_save_load_round_trip(model, out):
    model.save(out)
    assert list(LanguageModel.load(out).dictionaries.items()) == list(
        model.dictionaries.items()
    )


def reference_prediction(text, dictionaries):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()).lstrip(b" ")
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    compressed_sizes = {}
    for language, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        compressed_sizes[language] = sum(
            len(compress(normalized[start : start + 4096]))
            for start in range(0, len(normalized), 4096)
        )
    best, second_best, *_ = sorted(compressed_sizes, key=compressed_sizes.get)
    return best, 1 - compressed_sizes[best] / compressed_sizes[second_best]


def test_predictions_match_reference_implementation(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir)
    model = LanguageModel.fit(docs.where("doc_id % 2 = 0"))
    expected = {
        doc_id: (
            reference_prediction(text, model.dictionaries)
            if any(map(str.isalpha, text))
            else ("und", 0)
        )
        for doc_id, text in read_texts(tiny_dir).items()
    }
    assert collect_by_id(model.predict(docs), "lang_pred", "score") == expected


@pytest.mark.parametrize("excerpt_chars, size", [(100, 100), (None, 3000)])
def test_training_text_is_truncated_to_excerpt_or_dictionary_size(
    spark, excerpt_chars, size
):
    docs = spark.createDataFrame([("ba" * 9000, "open")], "text string, lang string")
    assert (
        len(
            LanguageModel.fit(
                docs, dictionary_bytes=3000, excerpt_chars=excerpt_chars
            ).dictionaries["open"]
        )
        == size
    )
