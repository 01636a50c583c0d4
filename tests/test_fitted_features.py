"""Tests that encoders fitted on training data apply to unseen rows, including after a save and reload."""

import pytest

from modelyard.operators.encoding import Dictionary, FrequentCodes
from modelyard.plans.clicks.features import (
    click_features,
    click_frequent_codes,
    read_clicks,
)
from modelyard.plans.passengers.features import (
    passenger_dictionaries,
    passenger_features,
    read_passengers,
)


def create_feature_df(spark, dtype, *values):
    return spark.createDataFrame(list(enumerate(values)), f"id int, x {dtype}")


def values(df, col_name="x"):
    return [row[col_name] for row in df.orderBy("id").collect()]


def test_collapses_rare_unseen_and_null_codes(spark, out):
    codes_df = out.write(
        "codes",
        FrequentCodes.fit(
            create_feature_df(spark, "int", 1, 1, 2, None, None), ["x"]
        ).table,
    )
    collapsed_df = FrequentCodes.from_table(codes_df).collapse_rare(
        create_feature_df(spark, "int", 1, 2, 3, None), ["x"]
    )
    assert values(collapsed_df) == [1, -1, -1, -1]


@pytest.mark.parametrize(
    ("null_is_value", "codes"), [(["x"], [2, 1, 0, -1]), ([], [1, 0, -1, -1])]
)
def test_dictionary_assigns_codes_in_code_point_order(spark, null_is_value, codes):
    dictionary = Dictionary.fit(
        create_feature_df(spark, "string", "a", "B", None, "a"), ["x"], null_is_value
    )
    assert (
        values(
            dictionary.encode(
                create_feature_df(spark, "string", "a", "B", None, "new"), "x", "code"
            ),
            "code",
        )
        == codes
    )


def test_encoders_reload_from_job_output(spark, tiny_dir, out):
    click_frequent_codes(spark, tiny_dir, out_dir=out.root)
    collapsed_df = FrequentCodes.from_table(out.read("frequent_codes")).collapse_rare(
        read_clicks(spark, tiny_dir), ["os"]
    )
    assert (
        collapsed_df.select("click_id", "os")
        .exceptAll(click_features(spark, tiny_dir).select("click_id", "os"))
        .isEmpty()
    )

    passenger_dictionaries(spark, tiny_dir, out_dir=out.root)
    encoded_df = Dictionary.from_table(out.read("dictionaries")).encode(
        read_passengers(spark, tiny_dir), "cabin", "code"
    )
    expected_df = passenger_features(spark, tiny_dir).select(
        "passenger_id", "cabin_code"
    )
    assert encoded_df.select("passenger_id", "code").exceptAll(expected_df).isEmpty()
