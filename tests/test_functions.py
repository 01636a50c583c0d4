"""Edge case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, struct

from modelyard.functions import arrays, categories, numbers, strings, times
from modelyard.operators.reshaping import cast_columns, split_on_null
from modelyard.storage import create_small_table


@pytest.fixture
def apply(spark):
    def evaluate(expression, dtype, values):
        df = create_small_table(spark, [{"x": value} for value in values], f"x {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_categorical_encoding(apply):
    values = ["S", "s", None]
    assert apply(
        categories.encode_fixed("x", {"S": 0}, null_code=2), "string", values
    ) == [0, None, 2]
    assert apply(
        categories.replace_values("x", {"S": None, None: "?"}), "string", values
    ) == [None, "s", "?"]
    assert apply(categories.is_distinct_from("x", "S"), "string", values) == [
        False,
        True,
        True,
    ]
    assert apply(categories.presence_flag("x"), "string", values) == [1, 1, 0]
    assert apply(categories.one_hot_columns("x", ["S"])["x_S"], "string", values) == [
        1,
        0,
        0,
    ]


def test_name_parts_extracts_title_up_to_last_period(apply):
    names = ["Oro, Mr. Pel", "Oro, Vas, Mrs. J. Pel, jr", "No comma.", "Oro, no stop"]
    parts = strings.name_parts("x")
    assert apply(parts.title, "string", names) == ["Mr.", "Mrs. J.", None, None]
    assert apply(parts.surname_length, "string", names) == [3, 8, 0, 0]


def test_tokenize_splits_only_on_ascii_separators(apply):
    texts = ["Don't-STOP\tÉÉ\n[a]\\b_c", "a b\rc … ¿d", "?!", ""]
    tokens = [["don't", "stop", "éé", "a", "b", "c"], ["a b\rc", "…", "¿d"], [], []]
    assert apply(strings.tokenize("x"), "string", texts) == tokens
    assert apply(strings.text_length("x", "words"), "string", texts) == [6, 3, 0, 0]
    assert apply(strings.text_length("x", "characters"), "string", ["😀 é"]) == [3]


def test_first_item_is_untrimmed(apply):
    assert apply(strings.first_item("x"), "string", [" a, b", ",b", "c", None]) == [
        " a",
        "",
        "c",
        None,
    ]


def test_parse_timestamp_accepts_only_valid_complete_timestamps(apply):
    texts = [
        " 2024-03-10 02:30:00\t",
        "2023-02-29 10:00:00",
        "2024-02-29",
        "2024-02-29 24:00:00",
        "2024-2-9 1:00:00",
    ]
    assert apply(times.parse_timestamp("x"), "string", texts) == [
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
        None,
    ]
    assert apply(times.parse_timestamp("x", strict=True), "string", [None]) == [None]
    with pytest.raises(SparkRuntimeException, match="not a time"):
        apply(times.parse_timestamp("x", strict=True), "string", ["2024-02-29"])


@pytest.mark.parametrize(
    ("unit", "label", "start"),
    [
        ("year", "2024", datetime(2024, 1, 1)),
        ("month", "2024-03", datetime(2024, 3, 1)),
        ("day", "2024-03-10", datetime(2024, 3, 10)),
        ("hour", "2024-03-10 02", datetime(2024, 3, 10, 2)),
    ],
)
def test_periods_ignore_daylight_saving(apply, unit, label, start):
    period_struct = struct(times.to_period("x", unit), times.period_start("x", unit))
    assert apply(
        period_struct, "timestamp_ntz", [datetime(2024, 3, 10, 2, 30, 0, 5)]
    ) == [(label, start)]


def test_undefined_arithmetic_returns_null(apply):
    values = [-7.0, 0.0, 1.0, None]
    assert apply(numbers.log_transform("x"), "double", values) == [
        None,
        None,
        0.0,
        None,
    ]
    assert apply(numbers.safe_divide(lit(7), "x"), "double", values) == [
        -1.0,
        None,
        7.0,
        None,
    ]
    assert apply(numbers.floor_bin("x", 5), "double", values) == [-2, 0, 0, None]
    assert apply(numbers.clip("x", -1.0, 0.5), "double", values) == [
        -1.0,
        0.0,
        0.5,
        None,
    ]


def test_manhattan_distance_in_radians_and_degrees(apply):
    zero = lit(0.0)
    assert apply(
        numbers.manhattan_distance(zero, zero, "x", "x"), "double", [0.0, 1.0]
    ) == pytest.approx([0, 12742])
    distance_km = numbers.manhattan_distance(zero, zero, "x", zero, to_radians=True)
    assert apply(distance_km, "double", [90.0]) == pytest.approx([6371 * math.pi / 2])


def test_majority_vote_returns_zero_on_tie(apply):
    vote = numbers.majority_vote(*(col("x")[i] for i in range(4)))
    assert apply(vote, "array<int>", [[1, 1, 0, 0], [1, 1, 0, 1]]) == [0, 1]


def test_pad_sequences_pads_and_truncates_on_left(apply):
    padded = apply(arrays.pad_sequences("x", 3), "array<int>", [[], [7], [1, 2, 3, 4]])
    assert padded == [[0, 0, 0], [0, 0, 7], [2, 3, 4]]


def test_ties_resolve_to_lowest_class_index(apply):
    values = [[0.2, 0.4, 0.4, 0.0], None]
    assert apply(arrays.rank_classes("x"), "array<double>", values) == [
        [1, 2, 0, 3],
        None,
    ]
    assert apply(arrays.argmax("x"), "array<double>", values) == [1, None]
    assert apply(arrays.one_hot_array("x", 3), "int", [2, 3, -1, None]) == [
        [0, 0, 1],
        None,
        None,
        None,
    ]


def test_unseen_class_has_zero_probability(spark):
    vectors_df = spark.createDataFrame(
        [(Vectors.dense(0.25, 0.75),), (Vectors.dense([1.0]),)], ["x"]
    )
    assert [
        row[0] for row in vectors_df.select(arrays.class_probability("x")).collect()
    ] == [0.75, 0.0]


def test_cast_truncates_toward_zero_and_returns_null_for_invalid_values(spark):
    df = create_small_table(
        spark, [{"x": value} for value in (-2.9, 2.9, 1e30, math.nan)], "x double"
    )
    non_null_df, null_df = split_on_null(cast_columns(df, {"x": "int"}), "x")
    assert ([row.x for row in non_null_df.collect()], null_df.count()) == ([-2, 2], 2)
