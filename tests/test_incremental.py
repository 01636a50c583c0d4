"""Tests for exactly-once, in-order training despite late files, batching and crashes. Malformed lines are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from modelyard.plans.clicks.features import RAW_FEATURES
from modelyard.plans.clicks.streams import click_incremental_fit, stream_learning
from modelyard.storage import Folder
from modelyard.streaming.admission import process_files_in_order
from modelyard.streaming.batches import stream_files
from tests.compare import auc, read_pandas_table

FILE_COLUMNS = [*RAW_FEATURES, "click_time", "attributed_time", "is_attributed"]


@pytest.fixture(scope="module")
def train(small_dir):
    return (
        read_pandas_table(small_dir, "ad_clicks")
        .query("not is_test")
        .sort_values("click_id")
    )


def corrupt_files(files):
    """Overwrite files with invalid bytes to verify that they are not read again."""
    for file in files:
        file.write_bytes(b"x" * file.stat().st_size)


def crash_before_commit_marker(monkeypatch, job):
    """Run a job and inject a failure after it saves weights but before it marks their input files as processed."""
    write_json = Folder.write_json

    def write_or_fail(folder, name, value):
        if name.startswith("marks") and folder.holds("history"):
            raise RuntimeError("stopped by the test")
        write_json(folder, name, value)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Folder, "write_json", write_or_fail)
        job()


def assert_scores_holdout(history, holdout):
    features = holdout[list(RAW_FEATURES)].fillna(-1).assign(one=1).to_numpy()
    is_positive = holdout["is_attributed"] == 1
    accuracies = [
        ((features @ weights > 0) == is_positive).mean()
        for weights in history["weights"]
    ]
    assert list(history["accuracy"]) == pytest.approx(accuracies)
    assert auc(is_positive, features @ history["weights"].iloc[-1]) > 0.6


def assert_same_weights(actual, expected):
    np.testing.assert_allclose(
        np.stack(actual["weights"]), np.stack(expected["weights"]), rtol=1e-6
    )
    pd.testing.assert_frame_equal(
        actual[["rows_seen", "accuracy"]], expected[["rows_seen", "accuracy"]]
    )


def test_out_of_order_files_are_buffered_and_duplicates_quarantined(
    spark, tmp_path, out
):
    processed_batches = []

    def record_batch(df):
        processed_batches.append(sorted(row.file_no for row in df.collect()))

    def write_files_and_run(*file_numbers):
        for file_no in file_numbers:
            spark.sql(f"SELECT int({file_no}) AS file_no").write.parquet(
                out.path("inbox"), mode="append"
            )
        stream = stream_files(
            spark, out.path("inbox"), "file_no int", files_per_batch=len(file_numbers)
        )
        process_files_in_order(
            stream, lambda batch, _: batch, record_batch, out, files_at_once=3
        )
        corrupt_files(Path(out.path("inbox")).glob("*.parquet"))

    write_files_and_run(2, 5, 3)
    assert processed_batches == []
    write_files_and_run(0, 2, "NULL")
    write_files_and_run(4, 0, 1, 7)
    assert processed_batches == [[0], [1, 2, 3], [4, 5]]
    assert out.read_json("marks/2.json") == {"next": 6, "waiting": [[7, 2]]}
    assert {row.file_no for row in out.read("set_aside").collect()} == {0, 2, None}


def test_incremental_fit_runs_in_batches_and_resumes_after_crash(
    spark, small_dir, train, out, monkeypatch
):
    crash_before_commit_marker(
        monkeypatch,
        lambda: click_incremental_fit(
            spark, small_dir, out_dir=out.root, chunks_at_once=2
        ),
    )
    resumed = (
        click_incremental_fit(spark, small_dir, out_dir=out.root)
        .orderBy("chunk_no")
        .toPandas()
    )
    uninterrupted = (
        click_incremental_fit(spark, small_dir, out_dir=out.path("unbroken"))
        .orderBy("chunk_no")
        .toPandas()
    )
    holdout = train.head(-(-len(train) // 10))

    assert len(out.find("unbroken/progress/commits/[0-9]*")) == 3
    assert list(resumed["chunk_no"]) == list(range(1, 10)) and resumed[
        "rows_seen"
    ].max() == len(train) - len(holdout)
    assert_same_weights(resumed, uninterrupted)
    assert_scores_holdout(resumed, holdout)


def test_rerun_trains_only_on_rows_above_high_water_mark(spark, tiny_dir, out):
    clicks_df = spark.read.parquet(f"{tiny_dir}/ad_clicks.parquet").where("NOT is_test")

    def append_and_run(id_offset):
        out.append(
            "ad_clicks.parquet",
            clicks_df.withColumn("click_id", clicks_df.click_id + id_offset),
        )
        return (
            click_incremental_fit(spark, out.root, out_dir=out.path("fit"))
            .orderBy("chunk_no")
            .collect()
        )

    first_run = append_and_run(0)
    corrupt_files(Path(out.path("fit/chunks")).rglob("*.parquet"))
    assert (
        click_incremental_fit(spark, out.root, out_dir=out.path("fit"))
        .orderBy("chunk_no")
        .collect()
        == first_run
    )
    second_run = append_and_run(10**12)
    assert second_run[:9] == first_run and [row.chunk_no for row in second_run] == list(
        range(1, 15)
    )
    assert second_run[-1].rows_seen == first_run[-1].rows_seen + clicks_df.count()
    with pytest.raises(ValueError, match="isn't above"):
        append_and_run(-(10**12))


def test_trains_on_csv_files_in_file_number_order(
    spark, train, tmp_path, out, monkeypatch
):
    files = [
        train[:7000],
        train[:0],
        train[7000:7010].assign(is_attributed=2),
        train[7010:9000],
        train[9000:14_000],
    ]

    def write_csv_files(input_dir, *file_numbers):
        (tmp_path / input_dir).mkdir(exist_ok=True)
        for file_no in file_numbers:
            pdf = files[file_no][FILE_COLUMNS].convert_dtypes()
            pdf.to_csv(
                tmp_path / input_dir / f"2024 clicks {file_no:03d}.csv", index=False
            )
        return str(tmp_path / input_dir)

    def run(input_dir, **options):
        return (
            stream_learning(spark, input_dir, chunk_rows=4000, **options)
            .orderBy("file_no", "chunk_no")
            .toPandas()
        )

    assert list(run(write_csv_files("inbox", 4, 0), out_dir=out.root)["file_no"]) == [0]
    corrupt_files((tmp_path / "inbox").iterdir())
    crash_before_commit_marker(
        monkeypatch, lambda: run(write_csv_files("inbox", 2, 1), out_dir=out.root)
    )
    history = run(write_csv_files("inbox", 3), out_dir=out.root)

    chunks = [
        file[start : start + 4000]
        for file in files
        for start in range(0, len(file), 4000)
    ]
    holdout, *valid_chunks = (
        chunk.dropna(subset=list(RAW_FEATURES)).query("is_attributed in (0, 1)")
        for chunk in chunks
    )
    expected_positions = [[0, 1, 1], [2, 0, 2], [3, 0, 3], [4, 0, 3], [4, 1, 3]]
    assert (
        history[["file_no", "chunk_no", "run_no"]].to_numpy().tolist()
        == expected_positions
    )
    assert list(history["rows_seen"]) == list(
        np.cumsum([len(rows) for rows in valid_chunks])
    )
    assert list(history["n_rejected"]) == [
        len(chunk) - len(rows) for chunk, rows in zip(chunks[1:], valid_chunks)
    ]
    assert (
        out.read("rejected_lines").count()
        == 14_000 - len(holdout) - history["rows_seen"].max()
    )
    assert_scores_holdout(history, holdout)
    assert_same_weights(history, run(write_csv_files("at once", *range(5))))


def test_history_is_empty_without_training_clicks(spark, tiny_dir, out):
    out.write(
        "ad_clicks.parquet",
        spark.read.parquet(f"{tiny_dir}/ad_clicks.parquet").where("is_test"),
    )
    assert click_incremental_fit(spark, out.root).collect() == []


def test_accuracy_is_null_when_holdout_is_empty(spark, train, tmp_path):
    for file_no, pdf in enumerate([train[:0], train[:50]]):
        pdf[FILE_COLUMNS].convert_dtypes().to_csv(
            tmp_path / f"{file_no}.csv", index=False
        )
    (chunk,) = stream_learning(spark, str(tmp_path)).collect()
    assert (chunk.file_no, chunk.rows_seen + chunk.n_rejected, chunk.accuracy) == (
        1,
        50,
        None,
    )
