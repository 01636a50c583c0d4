"""Replay an append-only table as a stream of numbered chunk files."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from modelyard.operators.sampling import repartition_into_batches
from modelyard.storage import Folder
from modelyard.streaming.admission import FILE_NO
from modelyard.streaming.batches import stream_files

_HIGH_WATER_MARK_FILE = "_high_water_mark.json"


@dataclass(frozen=True)
class ChunkLog:
    """A log with one file per chunk of a table, ordered by the table's unique integer ``key``.

    Each run commits its chunks atomically with its high-water mark, so an interrupted run adds both or neither.
    """

    table: DataFrame
    key: str
    folder: Folder

    def append_new_rows(self, chunk_size_fn: Callable[[int], int]) -> int:
        """Append the rows above the high-water mark as new chunks, and return the total number of chunks in the log.

        ``chunk_size_fn`` maps the table's row count to a chunk size. Fails if the table has gained late-arriving
        rows below the high-water mark, since they can no longer be processed in order.
        """
        n_loads = len(self.folder.find("load-*"))
        state = (
            self.folder.read_json(f"load-{n_loads - 1}/{_HIGH_WATER_MARK_FILE}")
            if n_loads
            else {"last": None, "rows": 0, "chunks": 0}
        )
        is_new = lit(True) if state["last"] is None else col(self.key) > state["last"]
        n_rows, n_new, max_key = self.table.agg(
            count("*"), count_if(is_new), F.max(self.key)
        ).first()
        if n_rows - n_new > state["rows"]:
            raise ValueError(
                f"there are new rows whose {self.key} isn't above {state['last']}; begin in a new folder"
            )
        if not n_new:
            return state["chunks"]
        chunk_size = chunk_size_fn(n_rows)
        staging_dir = f"_incoming-{uuid.uuid4().hex[:12]}"
        chunked_df = repartition_into_batches(
            self.table.filter(is_new), chunk_size, self.key
        )
        file_no_col = (col("batch_no") + state["chunks"]).cast("int").alias(FILE_NO)
        writer = chunked_df.select(
            *self.table.columns, file_no_col, "batch_no"
        ).write.option("maxRecordsPerFile", 0)
        writer.partitionBy("batch_no").parquet(self.folder.path(staging_dir))
        state = {
            "last": max_key,
            "rows": n_rows,
            "chunks": state["chunks"] + -(-n_new // chunk_size),
        }
        self.folder.child(staging_dir).write_json(_HIGH_WATER_MARK_FILE, state)
        self.folder.move(staging_dir, f"load-{n_loads}")
        return state["chunks"]

    def stream(self, chunks_per_batch: int) -> DataFrame:
        """Stream the rows with their chunk's ``file_no``. Chunks arrive in write order."""
        schema = f"{self.table.schema.toDDL()}, {FILE_NO} int"
        return stream_files(
            self.folder.spark,
            self.folder.path("load-*"),
            schema,
            chunks_per_batch,
            nested=True,
        )
