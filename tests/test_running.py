"""Tests for the shared checkpoint directory, output folders and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from modelyard.cli import discover_jobs, main
from modelyard.storage import (
    CHECKPOINT_DIR,
    Folder,
    VersionedOutput,
    materialize_with_metric,
    get_shared_folder,
)


def test_each_run_gets_unique_folder_under_checkpoint_dir(spark):
    first = Folder.for_job(spark, "job")
    second = Folder.for_job(spark, "job")
    assert first != second and first.root.startswith(spark.conf.get(CHECKPOINT_DIR))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("rows", [0, 100])
def test_materialize_with_metric_counts_rows_once(spark, rows):
    materialized_df, row_count = materialize_with_metric(spark.range(rows).distinct())
    assert materialized_df.count() == row_count == rows


def test_write_does_not_overwrite_existing_table(spark, out):
    out.write("table", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        out.write("table", spark.range(1))
    assert out.read("table").count() == 3


def test_replace_is_atomic_on_failure_at_any_step(spark, out, monkeypatch):
    original_create = Folder.create

    def fail(*_):
        raise OSError("stopped by the test")

    def assert_replace_fails(df, commit_fn):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create", commit_fn)
            out.replace("table", df)

    assert_replace_fails(spark.range(9), fail)
    with pytest.raises(FileNotFoundError):
        out.read("table")
    first_version = out.replace("table", spark.range(3))
    assert_replace_fails(
        spark.range(8).selectExpr(
            "IF(id = 7, raise_error('stopped by the test'), id) AS id"
        ),
        original_create,
    )
    assert out.read("table").count() == 3
    assert_replace_fails(spark.range(9), fail)
    assert out.read("table").count() == 3
    assert_replace_fails(spark.range(5), lambda *args: fail(original_create(*args)))
    assert (out.read("table").count(), first_version.count()) == (5, 3)
    assert [
        spark.read.parquet(path).count()
        for path in VersionedOutput(out.child("table")).history()
    ] == [3, 5]


def test_concurrent_writers_replace_unversioned_table_atomically(spark, out):
    def write_with_concurrent_commit(path):
        spark.range(4).write.parquet(path)
        assert out.read("table").count() == 1
        assert out.replace("table", spark.range(2)).count() == 2

    out.write("table", spark.range(1))
    out.publish("table", write_with_concurrent_commit)
    assert (
        out.read("table").count() in (2, 4)
        and out.replace("table", spark.range(8)).count() == 8
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parent.parent / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in jobs_doc] == []


def test_cli_passes_options_to_jobs(spark, tiny_dir, out):
    main(
        [
            "trip_fixed_size_sample",
            tiny_dir,
            "--size",
            "7",
            "--result",
            out.path("sample"),
        ]
    )
    main(
        [
            "run_early_stop",
            tiny_dir,
            "--patiences",
            "1",
            "3",
            "--result",
            out.path("stops"),
        ]
    )
    main(
        [
            "digit_network_training",
            tiny_dir,
            "--schedule.epochs",
            "1",
            "--out-dir",
            out.root,
        ]
    )
    assert (out.read("sample").count(), out.read("passes").count()) == (7, 1)
    assert {row.patience for row in out.read("stops").collect()} == {1, 3}


def test_cli_passes_header_mapping(spark, tmp_path, out):
    (path := tmp_path / "pairs.csv").write_text(
        "No,question1,second,is_duplicate\n4,zu,ba,1\n"
    )
    main(
        [
            "ingest_pairs",
            str(path),
            str(path),
            "--headings",
            "No=pair_id",
            "second=question2",
            "--out-dir",
            out.root,
        ]
    )
    assert out.read("question_pairs.parquet").filter("NOT is_test").collect() == [
        (4, False, "zu", "ba", 1)
    ]
