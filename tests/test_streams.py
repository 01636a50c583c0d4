"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from modelyard.plans.clicks.conversion import fit_click_scorer, score_clicks
from modelyard.plans.clicks.features import read_clicks
from modelyard.plans.clicks.streams import (
    stream_examples,
    stream_ip_counts,
    stream_scores,
)
from modelyard.plans.scores.evaluation import TARGET_KEYS, read_scores, stream_auc
from modelyard.streaming.batches import (
    BatchTable,
    KeyedTable,
    append_stream,
    stream_files,
)
from tests.compare import auc, read_pandas_table
from tests.odd_tables import ROWS, write_table


@pytest.fixture
def inbox(spark, tmp_path):
    """Write the edge-case clicks to three files, one of them empty, and return the source directory."""
    clicks = ROWS["ad_clicks"]
    for file_index, rows in enumerate([clicks[:2], [], clicks[2:]]):
        write_table(tmp_path / "inbox", "ad_clicks", rows, str(file_index))
    return str(tmp_path / "inbox")


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Return a runner that fails a job between writing and committing batch 1, then restarts it."""

    def run(job):
        original_write = BatchTable.write

        def write_then_fail(table, batch_df, batch_id):
            original_write(table, batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "write", write_then_fail)
            job()
        return job()

    return run


def test_stream_examples_writes_exactly_once(spark, inbox, out, crash_then_resume):
    result = crash_then_resume(
        lambda: stream_examples(spark, inbox, out_dir=out.root, files_per_batch=1)
    )
    train = [row for row in ROWS["ad_clicks"] if not row[1]]
    expected = [
        (row[0], [-1 if code is None else code for code in row[2:7]], int(row[9] == 1))
        for row in train
    ]
    assert sorted(map(tuple, result.collect())) == expected
    assert sorted(row.n_rows for row in out.read("batch_sizes").collect()) == [0, 2, 4]


def test_ip_counts_update_when_new_files_arrive(
    spark, inbox, tmp_path, out, crash_then_resume
):
    def run():
        counts = stream_ip_counts(spark, inbox, out_dir=out.root, files_per_batch=2)
        return {tuple(row[:2]): tuple(row[2:]) for row in counts.collect()}

    expected = {
        (False, 7): (3, 2),
        (False, 8): (1, 0),
        (False, 9): (1, 1),
        (False, 2**40): (1, 1),
        (True, 7): (2, 2),
    }
    assert crash_then_resume(run) == expected
    write_table(tmp_path / "inbox", "ad_clicks", ROWS["ad_clicks"][:1], "late")
    assert run() == {**expected, (False, 7): (4, 3)}


def test_stream_files_supports_csv(spark, out):
    spark.range(0, 9, 1, 2).write.csv(out.path("inbox"), header=True)
    stream = stream_files(
        spark, out.path("inbox"), "id long", files_per_batch=1, file_format="csv"
    )
    assert sorted(
        row.id for row in append_stream(stream, out, "copy").collect()
    ) == list(range(9))


def test_snapshots_preserve_unchanged_keys(spark, out):
    table = KeyedTable(
        BatchTable(out, "table", "key int, value int"), ["key"], snapshot_every=2
    )
    assert table.read().count() == 0
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 1)], [(1, 2)], [], [(3, 4), (1, None)]]
    ):
        table.upsert(spark.createDataFrame(rows, table.versions.schema), batch_id)
    assert dict(table.read().collect()) == {1: None, 2: 1, 3: 4}
    assert (
        dict(table.read(before=2).collect())
        == dict(table.read(before=3).collect())
        == {1: 2, 2: 1}
    )


def test_streaming_scores_match_batch_scores(spark, tiny_dir, inbox, tmp_path, out):
    scorer = fit_click_scorer(read_clicks(spark, tiny_dir), with_hour=True)
    scorer.save(out.path("model"))
    stream_scores(spark, inbox, out.path("model"), out_dir=out.root, files_per_batch=1)
    write_table(
        tmp_path / "inbox", "ad_clicks", [(99, True, *ROWS["ad_clicks"][0][2:])], "late"
    )
    streaming_scores = stream_scores(spark, inbox, out.path("model"), out_dir=out.root)
    batch_scores = score_clicks(scorer, spark.read.parquet(inbox).where("is_test"))
    assert sorted(streaming_scores.collect()) == sorted(batch_scores.collect())


def test_streaming_auc_matches_auc_of_binned_scores(
    spark, small_dir, out, crash_then_resume
):
    read_scores(spark, small_dir).repartition(3).write.parquet(out.path("inbox"))
    estimates = crash_then_resume(
        lambda: stream_auc(
            spark, out.path("inbox"), out_dir=out.root, files_per_batch=1
        )
    )
    rows = estimates.collect()
    groups = (
        read_pandas_table(small_dir, "validation_scores")
        .query("is_binary")
        .dropna()
        .groupby(list(TARGET_KEYS))
    )
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group(tuple(row[:3]))
        assert (row.n_positive, row.n_negative) == (
            (group["truth"] == 1).sum(),
            (group["truth"] == 0).sum(),
        )
        if row.n_positive and row.n_negative:
            assert row.auc == pytest.approx(
                auc(group["truth"], np.floor(group["score"] * 200).clip(0, 199))
            )
        else:
            assert row.auc is None
