"""Process a stream's numbered files in sequence, regardless of arrival order.

Each micro-batch writes a marker with the next expected file number and the pending out-of-order files. Those files
are buffered in the ``early`` table, so the source is never reread once a batch has committed. A replayed batch starts
from the previous batch's marker, so it processes the same files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from modelyard.storage import Folder, materialize
from modelyard.streaming.batches import BATCH_ID, BatchTable, for_each_batch

log = logging.getLogger(__name__)

FILE_NO = "file_no"


def process_files_in_order(
    stream: DataFrame,
    prepare: Callable[[DataFrame, int], DataFrame],
    handler: Callable[[DataFrame], None],
    folder: Folder,
    files_at_once: int,
) -> None:
    """Pass files from number 0 up to the first gap to ``handler``, in groups of ``files_at_once``, then stop.

    ``prepare`` maps a batch and its ID to rows with a ``file_no``. Each file must arrive in a single batch and have
    at least one row. Rows whose file number is null or was seen in an earlier batch are quarantined in the
    ``set_aside`` table. After a failure, ``handler`` may receive the last batch's files again.
    """
    file_no_col = col(FILE_NO)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folder.exists(_batch_marker_path(batch_id)):
            return
        marker = (
            folder.read_json(_batch_marker_path(batch_id - 1))
            if batch_id
            else {"next": 0, "waiting": []}
        )
        next_file = marker["next"]
        pending = dict(marker["waiting"])
        df = materialize(prepare(batch_df, batch_id))
        buffer, quarantine = (
            BatchTable(folder, name, df.schema.toDDL())
            for name in ("early", "set_aside")
        )

        batch_files = {row[FILE_NO] for row in df.select(FILE_NO).distinct().collect()}
        new_files = {
            file
            for file in batch_files
            if file is not None and file >= next_file and file not in pending
        }
        is_new = coalesce(file_no_col.isin(*new_files), lit(False))
        if new_files != batch_files:
            log.warning(
                "files are set aside, since their numbers are missing or taken: %s",
                batch_files - new_files,
            )
            quarantine.write(df.filter(~is_new), batch_id)
        first_gap = next(
            file
            for file in count(next_file)
            if file not in new_files and file not in pending
        )
        if deferred := {file: batch_id for file in new_files if file > first_gap}:
            buffer.write(df.filter(is_new & (file_no_col > first_gap)), batch_id)

        for start in range(next_file, first_gap, files_at_once):
            group = range(start, min(start + files_at_once, first_gap))
            buffered_df = buffer.read(
                sorted({pending.pop(file) for file in group if file in pending})
            ).drop(BATCH_ID)
            handler(
                df.filter(is_new)
                .unionByName(buffered_df)
                .filter(file_no_col.between(group[0], group[-1]))
            )
        folder.write_json(
            _batch_marker_path(batch_id),
            {"next": first_gap, "waiting": sorted((pending | deferred).items())},
        )
        log.info(
            "file %d is next; %d later ones wait", first_gap, len(pending | deferred)
        )

    for_each_batch(stream, process_batch, folder)


def _batch_marker_path(batch_id: int) -> str:
    return f"marks/{batch_id}.json"
