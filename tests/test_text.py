"""Tests for vocabulary fitting and encoding, covering both map-side and join-based execution."""

import numpy as np
from modelyard.operators.vocabulary import Texts, Vocabulary

TEXTS = Texts(
    "id", {"text": "ids"}, filler="none", num_words=4, length=3, is_later=None
)


def corpus(spark):
    rows = [(5, "c b rare"), (-2, "B, c! a a"), (7, None), (8, ""), (9, "a b c rare a")]
    return spark.createDataFrame(rows, "id long, text string")


def test_ties_break_by_first_occurrence_and_num_words_is_exclusive(spark, any_size):
    vocabulary = Vocabulary.fit(corpus(spark), TEXTS)
    assert dict(vocabulary.table.collect()) == {"a": 1, "b": 2, "c": 3}
    encoded = dict(vocabulary.encode(corpus(spark)).select("id", "ids").collect())
    assert encoded == {5: [3, 2], -2: [2, 3, 1, 1], 7: [], 8: [], 9: [1, 2, 3, 1]}


def test_empty_vocabulary_encodes_to_empty_sequences(spark):
    empty_text_df = corpus(spark).filter("id = 8")
    assert (
        Vocabulary.fit(empty_text_df, TEXTS)
        .encode(corpus(spark))
        .filter("size(ids) = 0")
        .count()
        == 5
    )
