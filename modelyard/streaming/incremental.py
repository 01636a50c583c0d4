"""Incremental training on a stream of chunks, each applied exactly once and in order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_if, desc, lit, shiftleft

from modelyard.models.learners import Task
from modelyard.models.logistic import OnlineLogistic
from modelyard.operators.matrices import Matrix
from modelyard.storage import Folder, create_small_table
from modelyard.streaming.admission import FILE_NO, process_files_in_order

log = logging.getLogger(__name__)

MAX_CHUNKS_PER_PASS = 1024

_HISTORY, _HOLDOUT = "history", "holdout"
_HISTORY_SCHEMA = """
    file_no int, chunk_no int, run_no int, n_rejected long, rows_seen long, weights array<double>, accuracy double,
    precision array<double>"""


def fit_incremental(
    stream: DataFrame,
    prepare: Callable[[DataFrame, int], DataFrame],
    task: Task,
    folder: Folder,
    chunks_at_once: int = MAX_CHUNKS_PER_PASS,
) -> DataFrame:
    """Update a logistic model with each new chunk of a file stream, and score a holdout set after every update.

    ``prepare`` maps a batch to the task's rows, each with a ``file_no``, a ``chunk_no`` within that file (both
    zero-based) and a ``rejected`` flag. A row with a null ``chunk_no`` only signals that its file has arrived. The
    first chunk of file 0 is the holdout set. Up to ``chunks_at_once`` chunks share the same passes over the data,
    which doesn't change the per-chunk weights.

    Returns the training history, with one row per chunk and the ``run_no`` that applied it. The history is also the
    model checkpoint, so each chunk is applied and recorded atomically, and replayed chunks are detected and skipped.
    """
    process_files_in_order(
        stream,
        prepare,
        _IncrementalTrainer(folder, task, chunks_at_once).take,
        folder,
        chunks_at_once,
    )
    return _read_history(folder).drop("precision")


def progressive_validation(
    weight_history: Sequence[Sequence[float]], holdout_df: DataFrame, task: Task
) -> list[float | None]:
    """Compute the holdout accuracy of each weight vector (intercept last) in a single pass.

    Every accuracy is ``None`` if the holdout set is empty.
    """
    weights = np.transpose(weight_history)

    def is_correct(block: np.ndarray) -> np.ndarray:
        return (block[:, :-1] @ weights[:-1] + weights[-1] > 0) == (block[:, -1:] == 1)

    correct_matrix = Matrix.of_columns([*task.features, task.label]).then(
        is_correct, len(weight_history)
    )
    scored_df = holdout_df.select(
        array_to_vector(correct_matrix.to_column("double")).alias("right")
    )
    # Summarizer fails on empty input. Grouping by a constant yields no groups in that case, so it is never evaluated.
    grouped = scored_df.groupBy(lit(True))
    totals = grouped.agg(
        Summarizer.sum(col("right")).alias("right"), count("*").alias("n")
    ).first()
    return (
        (totals.right.toArray() / totals.n).tolist()
        if totals
        else [None] * len(weight_history)
    )


class _IncrementalTrainer:
    """A single training run, which resumes from the last chunk in the history."""

    def __init__(self, folder: Folder, task: Task, chunks_at_once: int) -> None:
        self._folder = folder
        self._task = task
        self._at_once = chunks_at_once
        self._run_no = 1 + len(folder.find("runs/*"))
        folder.create(f"runs/{self._run_no}")
        self._last_turn = 0
        self._model = OnlineLogistic.blank(len(task.features))
        if (
            last := _read_history(folder)
            .withColumn("turn", _chunk_sort_key())
            .orderBy(desc("turn"))
            .first()
        ):
            precision = np.reshape(last.precision, (len(last.weights), -1))
            self._last_turn = last.turn
            self._model = OnlineLogistic(
                np.array(last.weights), precision, last.rows_seen
            )

    def take(self, files_df: DataFrame) -> None:
        """Train on the next files in the sequence, skipping chunks that are already in the history."""
        df = files_df.withColumn("turn", _chunk_sort_key())
        is_rejected = col("rejected")
        count_exprs = count_if(is_rejected).alias("n_rejected"), count_if(
            ~is_rejected
        ).alias("n_usable")
        chunks = df.groupBy("turn", FILE_NO, "chunk_no").agg(*count_exprs).collect()
        examples = df.filter(~is_rejected).select(
            col("turn").alias("chunk_no"), *self._task.features, self._task.label
        )
        if any(chunk.file_no == 0 for chunk in chunks):
            self._folder.replace(_HOLDOUT, examples.filter("chunk_no = 0"))
        new_chunks = sorted(
            chunk for chunk in chunks if (chunk.turn or 0) > self._last_turn
        )
        for start in range(0, len(new_chunks), self._at_once):
            self._learn(examples, new_chunks[start : start + self._at_once])

    def _learn(self, examples: DataFrame, chunks: Sequence[Row]) -> None:
        chunk_keys = [chunk.turn for chunk in chunks if chunk.n_usable]
        cached_df = examples.filter(
            col("chunk_no").between(chunks[0].turn, chunks[-1].turn)
        ).persist()
        try:
            updated = (
                dict(
                    zip(
                        chunk_keys, self._model.learn(cached_df, self._task, chunk_keys)
                    )
                )
                if chunk_keys
                else {}
            )
        finally:
            cached_df.unpersist()
        models = [self._model]
        for chunk in chunks:
            models.append(updated.get(chunk.turn, models[-1]))
        holdout_df = self._folder.read(_HOLDOUT, examples.schema)
        accuracies = progressive_validation(
            [model.weights for model in models[1:]], holdout_df, self._task
        )
        history_rows = [
            dict(
                chunk.asDict() | vars(model),
                run_no=self._run_no,
                accuracy=accuracy,
                precision=model.precision.ravel(),
            )
            for chunk, model, accuracy in zip(chunks, models[1:], accuracies)
        ]
        self._folder.append(
            _HISTORY,
            create_small_table(self._folder.spark, history_rows, _HISTORY_SCHEMA),
        )
        self._last_turn, self._model = chunks[-1].turn, models[-1]
        log.info(
            "%d rows learned: held-out accuracy %s",
            self._model.rows_seen,
            accuracies[-1],
        )


def _chunk_sort_key() -> Column:
    """Return a numeric key that orders chunks across all files. The holdout chunk has key 0."""
    return shiftleft(col(FILE_NO).cast("long"), 32) + col("chunk_no")


def _read_history(folder: Folder) -> DataFrame:
    if folder.holds(_HISTORY):
        return folder.read(_HISTORY, _HISTORY_SCHEMA)
    return create_small_table(folder.spark, [], _HISTORY_SCHEMA)
