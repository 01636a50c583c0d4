"""End-to-end tests for the modelling jobs, evaluated on held-out data.

Spark ML runs one job per level of each boosted tree, so these tests use small ensembles.
"""

import shutil
import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit
from modelyard.models.persistence import ModelMismatchError, load_model
from modelyard.plans.clicks import conversion
from modelyard.plans.clicks.features import RAW_FEATURES
from modelyard.plans.comments.features import LABELS, comment_sequences
from modelyard.plans.comments.toxicity import (
    SCHEDULE,
    comment_model_fit,
    comment_scoring,
    comment_template_scoring,
    comment_toxicity_scoring,
)
from modelyard.plans.digits.classifiers import (
    digit_files_to_submission,
    digit_kernel_classifier,
    digit_network_training,
    digit_scoring,
)
from modelyard.plans.passengers import features
from modelyard.plans.trips.duration import (
    trip_cross_validation,
    trip_duration_prediction,
    trip_grid_search,
    trip_saved_model_scoring,
    trip_scoring,
)
from modelyard.sources.submissions import read_predictions
from modelyard.sources.tables import read_table
from tests.compare import auc, read_pandas_table

AGE_FOREST = replace(features.AGE_FOREST, trees=20)


def join_with_input(result, data_dir, table_name):
    """Join the result to its input table, suffixing overlapping input columns with ``_stored``."""
    result_pdf = result.toArrow().to_pandas()
    input_pdf = read_pandas_table(data_dir, table_name)
    return result_pdf.merge(
        input_pdf,
        on=input_pdf.columns[0],
        suffixes=("", "_stored"),
        validate="one_to_one",
    )


def submission(out):
    return read_predictions(out.spark, out.path("submission")).toPandas()


def write_test_only_table(out, data_dir, table_name):
    """Write only the table's test rows to a separate data directory and return its path."""
    out.write(
        f"unlabelled/{table_name}.parquet",
        read_table(out.spark, data_dir, table_name).where("is_test"),
    )
    return out.path("unlabelled")


def high_conversion_app_auc(result, data_dir):
    """Return the AUC on test clicks, treating apps above the overall training conversion rate as positive."""
    clicks = read_pandas_table(data_dir, "ad_clicks")
    train = clicks.query("not is_test")
    scored = join_with_input(result, data_dir, "ad_clicks")
    assert (
        len(scored) == clicks["is_test"].sum()
        and scored["is_attributed"].between(0, 1).all()
    )
    converted = train["is_attributed"] == 1
    return auc(
        scored["app"].map(converted.groupby(train["app"]).mean()) > converted.mean(),
        scored["is_attributed"],
    )


def test_boosted_click_model_trains_and_reloads(spark, small_dir, out):
    trees = replace(conversion.BOOSTED, rounds=6)
    result = conversion.click_conversion_boosted(
        spark, small_dir, out_dir=out.root, trees=trees
    )
    assert high_conversion_app_auc(result, small_dir) > 0.7
    assert list(submission(out)) == ["click_id", "is_attributed"]
    rescored = conversion.click_boosted_scoring(spark, small_dir, out.path("model"))
    assert sorted(rescored.collect()) == sorted(result.collect())

    importance = (
        conversion.click_feature_importance(spark, small_dir, trees=trees)
        .orderBy("place")
        .collect()
    )
    assert importance == out.read("feature_importance").orderBy("place").collect()
    assert (
        importance
        == conversion.click_feature_importance(
            spark, small_dir, model_dir=out.path("model")
        ).collect()
    )
    assert len(importance) == 7 and sum(
        row.share for row in importance
    ) == pytest.approx(1)


@pytest.mark.parametrize("holdout", [True, False])
def test_weighted_click_model_trains_and_reloads(spark, small_dir, out, holdout):
    trees = replace(conversion.WEIGHTED, rounds=4)
    result = conversion.click_conversion_weighted(
        spark, small_dir, out_dir=out.root, trees=trees, holdout=holdout
    )
    history = out.read("auc_by_round").orderBy("round").toPandas()
    ((best_round, valid_auc),) = (
        result.select("best_round", "valid_auc").distinct().collect()
    )
    assert high_conversion_app_auc(result, small_dir) > 0.65
    if holdout:
        assert (best_round, valid_auc) == (
            history["valid_auc"].argmax() + 1,
            history["valid_auc"].max(),
        )
    else:
        assert (best_round, valid_auc) == (4, None)
    rescored = conversion.click_boosted_scoring(
        spark, write_test_only_table(out, small_dir, "ad_clicks"), out.path("model")
    )
    assert sorted(rescored.collect()) == sorted(
        result.select("click_id", "is_attributed").collect()
    )


def test_weighted_click_model_fits_30_rounds_without_holdout(spark, tiny_dir):
    stumps = replace(conversion.WEIGHTED, depth=1)
    assert (
        conversion.click_conversion_weighted(
            spark, tiny_dir, trees=stumps, holdout=False
        )
        .first()
        .best_round
        == 30
    )


def test_click_files_to_submission(spark, small_dir, tmp_path, out):
    clicks = read_pandas_table(small_dir, "ad_clicks").convert_dtypes()
    train = clicks.query("not is_test")
    test = clicks.query("is_test")
    paths = str(tmp_path / "train.csv"), str(tmp_path / "test.csv")
    train[[*RAW_FEATURES, "click_time", "attributed_time", "is_attributed"]].to_csv(
        paths[0], index=False
    )
    test[["click_id", *RAW_FEATURES, "click_time"]].to_csv(paths[1], index=False)
    trees = replace(conversion.WEIGHTED, rounds=3)
    result = conversion.click_files_to_submission(
        spark, *paths, out_dir=out.root, trees=trees
    )
    pdf = result.orderBy("is_test", "row_no").toPandas()
    source = pd.concat([train, test], ignore_index=True)

    is_malformed = (
        source[list(RAW_FEATURES)].isna().any(axis=1)
        | ~source["is_test"] & source["is_attributed"].isna()
    )
    assert (
        list(pdf["split"] == "rejected") == list(is_malformed)
        and pdf["click_id"].is_unique
    )
    assert list(pdf["probability"].isna()) == list(
        pdf["split"].isin(["rejected", "unused"])
    )
    assert (
        pdf["split"].isin(["fit", "valid"]).sum()
        == 4 * source["is_attributed"][~is_malformed].sum()
    )
    is_validation = pdf["split"] == "valid"
    assert (
        auc(source["is_attributed"][is_validation], pdf["probability"][is_validation])
        > 0.65
    )
    assert sorted(submission(out)["click_id"].astype(int)) == sorted(test["click_id"])


def test_baseline_cross_validation(spark, small_dir):
    result = conversion.click_baseline_cross_validation(
        spark, small_dir, trees=replace(conversion.BASELINE, rounds=5)
    )
    pdf = join_with_input(result, small_dir, "ad_clicks")
    is_correct = (pdf["probability"] > 0.5) == pdf["label"]
    np.testing.assert_allclose(
        pdf["fold_accuracy"], is_correct.groupby(pdf["fold"]).transform("mean")
    )
    assert auc(pdf["label"], pdf["probability"]) > 0.7


def test_saved_click_model_is_self_contained(spark, small_dir, out):
    result = conversion.click_saved_model_scoring(spark, small_dir)
    assert result.where("before_save != is_attributed").count() == 0
    assert high_conversion_app_auc(result, small_dir) > 0.7
    with pytest.raises(FileNotFoundError):
        conversion.click_scoring(spark, small_dir, out.root)


def test_click_network_trains_and_reloads(spark, small_dir, out):
    result = conversion.click_conversion_network(
        spark, small_dir, out_dir=out.root, iterations=8
    )
    pdf = join_with_input(result, small_dir, "ad_clicks")
    validation = pdf.query("split == 'valid'")
    assert len(validation) == (~pdf["is_test"]).sum() // 10
    metrics = out.read("held_out_metrics").first()
    assert (
        0.6
        < metrics.auc
        == pytest.approx(auc(validation["is_attributed"], validation["probability"]))
    )
    rescored = conversion.click_conversion_network(
        spark, small_dir, model_dir=out.path("model"), score_only=True
    )
    assert sorted(rescored.collect()) == sorted(result.where("is_test").collect())


def test_click_network_learns_with_suggested_rate_and_default_iterations(
    spark, small_dir, out
):
    conversion.click_conversion_network(spark, small_dir, out_dir=out.root, rate=0.3)
    assert out.read("held_out_metrics").first().auc > 0.65


def test_age_imputation_beats_median_baseline(spark, small_dir):
    result = features.passenger_age_imputation(spark, small_dir, age_forest=AGE_FOREST)
    pdf = join_with_input(result, small_dir, "passengers")
    assert list(pdf["age_filled"]) == list(pdf["age"].fillna(pdf["model_age"]))
    test = pdf.query("is_test and not was_missing")
    median = pdf.query("not is_test")["age"].median()
    assert (test["model_age"] - test["age"]).abs().mean() < 0.8 * (
        median - test["age"]
    ).abs().mean()


def test_age_forest_beats_median_baseline_in_cross_validation(spark, small_dir, out):
    result = features.passenger_age_cross_validation(
        spark, small_dir, out_dir=out.root, age_forest=AGE_FOREST
    )
    pdf = result.orderBy("passenger_id").toPandas()
    metrics = out.read("fold_errors").orderBy("fold").collect()
    assert (
        len(pdf)
        == read_pandas_table(small_dir, "passengers")
        .query("not is_test")["age"]
        .count()
    )
    assert list(pdf["fold"]) == [
        i for i, indices in enumerate(np.array_split(pdf.index, 5)) for _ in indices
    ]
    for fold_id, fold in pdf.groupby("fold"):
        maes = [
            (fold[name] - fold["age"]).abs().mean()
            for name in ("model_age", "median_age")
        ]
        assert (
            set(fold["median_age"]) == {pdf["age"].drop(fold.index).median()}
            and maes[0] < 0.8 * maes[1]
        )
        assert (
            [*fold[["model_mae", "median_mae"]].iloc[0]]
            == [*metrics[fold_id][1:]]
            == pytest.approx(maes)
        )


def test_feature_matrices_handle_edge_case_rows(spark, odd_dir):
    pdf = features.passenger_model_matrices(
        spark, odd_dir, age_forest=AGE_FOREST
    ).toPandas()
    x_tree = np.stack(pdf["tree_features"])
    x_kernel = np.stack(pdf["kernel_features"])
    assert (x_tree.shape, x_kernel.shape) == ((8, 16), (8, 20)) and np.isfinite(
        np.hstack([x_tree, x_kernel])
    ).all()
    np.testing.assert_allclose(
        x_kernel[~pdf["is_test"], :12].mean(axis=0), 0, atol=1e-12
    )
    np.testing.assert_allclose(x_kernel[~pdf["is_test"], :12].std(axis=0), 1)


def test_trip_duration_model_beats_median_baseline(spark, medium_dir, out):
    pdf = join_with_input(
        trip_duration_prediction(spark, medium_dir, out_dir=out.root),
        medium_dir,
        "taxi_trips",
    )
    assert (
        list(pdf["predicted_duration"].notna()) == list(pdf["usable"])
        and not pdf["usable"].all()
    )
    scored = pdf.dropna(subset=["predicted_duration", "trip_duration"])
    y_true = scored["trip_duration"]
    assert (scored["predicted_duration"] - y_true).abs().mean() < 0.95 * (
        y_true.median() - y_true
    ).abs().mean()
    assert (list(submission(out)), len(submission(out))) == (
        ["id", "trip_duration"],
        pdf["is_test"].sum(),
    )


def test_saved_trip_model_is_self_contained(spark, small_dir, out):
    result = trip_saved_model_scoring(spark, small_dir, out_dir=out.root)
    assert result.where(
        "before_save <=> predicted_duration AND usable = isnotnull(before_save)"
    ).count() == len(submission(out))
    rescored = trip_scoring(
        spark, write_test_only_table(out, small_dir, "taxi_trips"), out.path("model")
    )
    assert sorted(rescored.collect()) == sorted(result.drop("before_save").collect())
    with pytest.raises(FileNotFoundError):
        trip_scoring(spark, small_dir, out.root)


def test_trip_cross_validation(spark, medium_dir):
    pdf = join_with_input(
        trip_cross_validation(spark, medium_dir), medium_dir, "taxi_trips"
    ).sort_values("trip_id")
    assert list(pdf["fold"]) == [
        i for i, indices in enumerate(np.array_split(pdf.index, 3)) for _ in indices
    ]
    for _, fold in pdf.groupby("fold"):
        log_duration = np.log1p(fold["trip_duration"])
        np.testing.assert_allclose(
            fold["fold_msle"],
            ((log_duration - np.log1p(fold["predicted"])) ** 2).mean(),
        )
        assert (
            fold["fold_msle"].max()
            < ((log_duration - np.log1p(pdf["trip_duration"].median())) ** 2).mean()
        )


def test_trip_grid_search_matches_standalone_cross_validation(spark, small_dir):
    grid = trip_grid_search(spark, small_dir, folds=3).toPandas()
    expected_msle = (
        trip_cross_validation(spark, small_dir)
        .toPandas()
        .groupby("fold")["fold_msle"]
        .max()
    )
    assert list(grid.query("c == 1").eval("total_error / n")) == pytest.approx(
        list(expected_msle), rel=0.01
    )
    assert len(grid) == 19 * 3 and set(grid.query("is_best")["mean_msle"]) == {
        grid["mean_msle"].min()
    }


def test_comment_toxicity_model_trains_and_reloads(spark, medium_dir, out):
    result = comment_toxicity_scoring(spark, medium_dir, out_dir=out.root)
    pdf = join_with_input(result, medium_dir, "forum_comments")
    auc_by_label = dict(out.read("held_out_metrics").select("label", "auc").collect())
    for label in LABELS:
        validation = pdf.query("split == 'valid'").dropna(subset=f"{label}_stored")
        assert pdf[label].between(0, 1).all()
        if validation[f"{label}_stored"].sum() >= 10:
            assert (
                0.85
                < auc_by_label[label]
                == pytest.approx(auc(validation[f"{label}_stored"], validation[label]))
            )
    assert list(submission(out)) == ["comment_id", *LABELS]
    rescored = comment_scoring(spark, medium_dir, out.path("model"))
    assert sorted(rescored.collect()) == sorted(
        result.where("is_test").select("comment_id", *LABELS).collect()
    )


def test_new_comments_are_scored_with_saved_model_and_vocabulary(
    spark, tiny_dir, tmp_path, out
):
    schedule = replace(SCHEDULE, epochs=1, iterations=2, track_auc=False)
    expected = comment_model_fit(
        spark, tiny_dir, model_dir=out.path("model"), schedule=schedule
    ).toPandas()
    train = read_table(spark, tiny_dir, "forum_comments").where("NOT is_test")
    out.write("train/forum_comments.parquet", train)
    updates = {
        "is_test": lit(True),
        "comment_text": expr("coalesce(comment_text, 'fillna') || ' newword newword'"),
    }
    out.write("later/forum_comments.parquet", train.withColumns(updates))
    expected[["comment_id"]].assign(**dict.fromkeys(LABELS, 0.5)).to_csv(
        template := tmp_path / "template", index=False
    )

    scored = comment_template_scoring(
        spark, out.path("later"), out.path("model"), str(template)
    )
    pdf = scored.orderBy("row_no").toPandas()
    columns = ["comment_id", *LABELS]
    pd.testing.assert_frame_equal(pdf[columns], expected[columns], atol=1e-6)
    assert set(pdf["n_dropped"]) == {2} and list(pdf["row_no"]) == list(
        range(1, len(pdf) + 1)
    )
    assert scored.join(
        comment_sequences(spark, out.path("train")), ["comment_id", "ids"]
    ).count() == len(pdf)

    comment_toxicity_scoring(
        spark, tiny_dir, model_dir=out.path("other"), schedule=schedule
    )
    shutil.copytree(out.path("model/checkpoints"), out.path("mixed/checkpoints"))
    with pytest.raises(FileNotFoundError):
        comment_scoring(spark, tiny_dir, out.path("mixed"))
    shutil.copytree(out.path("other/encoder"), out.path("mixed/encoder"))
    with pytest.raises(ModelMismatchError, match="another vocabulary"):
        comment_scoring(spark, tiny_dir, out.path("mixed"))


def test_digit_kernel_classifier(spark, medium_dir, out):
    pdf = join_with_input(
        digit_kernel_classifier(spark, medium_dir, out_dir=out.root),
        medium_dir,
        "digit_images",
    )
    images = read_pandas_table(medium_dir, "digit_images")
    train = pdf.query("not is_test")
    assert (train["predicted"] == train["digit"]).mean() > 0.85
    assert (
        out.read("broken_images").count()
        == (images["pixels"].map(len) != 784).sum()
        > 0
    )
    ranks = (
        images.query("is_test")["image_id"]
        .rank()
        .astype(int)
        .set_axis(images.query("is_test")["image_id"])
    )
    labels = submission(out).dropna().astype(int).set_index("ImageId")["Label"]
    assert labels.to_dict() == {
        ranks[row.image_id]: row.predicted for row in pdf.query("is_test").itertuples()
    }


def test_digit_files_to_submission(spark, small_dir, tmp_path, out):
    images = read_pandas_table(small_dir, "digit_images").sort_values(
        ["is_test", "image_id"], ignore_index=True
    )
    images.at[len(images) - 2, "pixels"] = np.zeros(5, int)
    labels = (
        images["digit"]
        .astype("Int64")
        .astype("string")
        .fillna("")
        .add(",")
        .where(~images["is_test"], "")
    )
    lines = labels + images["pixels"].map(lambda pixels: ",".join(map(str, pixels)))
    for name, mask in (("train", ~images["is_test"]), ("test", images["is_test"])):
        (tmp_path / name).write_text("\n".join(["header", *lines[mask]]))
    result = digit_files_to_submission(
        spark, str(tmp_path / "train"), str(tmp_path / "test"), out_dir=out.root
    )
    pdf = result.orderBy("is_test", "row_no").toPandas()
    assert (
        list(pdf["accepted"])
        == list(pdf["predicted"].notna())
        == list(images["pixels"].map(len) == 784)
    )
    assert (
        pdf["image_id"].dropna().is_unique
        and pdf.dropna().eval("digit == predicted").mean() > 0.5
    )
    assert sorted(submission(out)["ImageId"].astype(int)) == list(
        range(1, images["is_test"].sum() + 1)
    )
    rescored = digit_scoring(spark, out.root, out.path("model"))
    assert sorted(rescored.collect()) == sorted(
        result.where("is_test AND accepted").select(rescored.columns).collect()
    )

    train = (
        out.read("digit_images.parquet").select("image_id", "digit", "pixels").dropna()
    )
    model = load_model(out.child("model"), fitted_on=train)
    assert model.transform(
        train.selectExpr("image_id", "slice(pixels, 1, 700) AS pixels")
    ).isEmpty()
    with pytest.raises(ModelMismatchError, match="was fitted on"):
        load_model(out.child("model"), fitted_on=train.where("digit > 0"))


def test_digit_network_scores_with_best_epoch(spark, medium_dir, out):
    pdf = join_with_input(
        digit_network_training(spark, medium_dir, out_dir=out.root),
        medium_dir,
        "digit_images",
    )
    validation = pdf.query("split == 'valid'")
    history = out.read("passes").orderBy("pass_no").toPandas()
    assert (
        len(validation) == -(-(~pdf["is_test"]).sum() // 10)
        and (validation["predicted"] == validation["digit"]).mean() > 0.85
    )
    np.testing.assert_allclose(pdf["probabilities"].map(sum), 1)
    label_probs = np.stack(validation["probabilities"])[
        np.arange(len(validation)), validation["digit"].astype(int)
    ]
    assert set(pdf["best_pass"]) == {history["valid_loss"].argmin()}
    assert -np.log(label_probs.clip(1e-7, 1 - 1e-7)).mean() == pytest.approx(
        history["valid_loss"].min(), rel=1e-4
    )
