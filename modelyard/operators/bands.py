"""Crosstabs with any number of columns, vertically partitioned into bands of adjacent columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, floor, sort_array, struct

from modelyard.functions import quoted
from modelyard.operators.frequencies import column_names
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import add_rank
from modelyard.session import run_concurrently
from modelyard.storage import Folder, create_small_table

BAND_COLUMNS = 500


@dataclass(frozen=True)
class BandedCrosstab:
    """A crosstab stored as tables ``band-0``, ``band-1``, etc., each with all rows and a range of the sorted levels.

    The ``index`` table maps each ``level`` to its ``band`` and ``column_name``. It is written last.
    """

    folder: Folder

    @classmethod
    def write(
        cls,
        counts: DataFrame,
        row: str,
        column: str,
        folder: Folder,
        band_columns: int = BAND_COLUMNS,
    ) -> BandedCrosstab:
        """Write the counts ``n`` for every row and level, as returned by ``densify_counts``, shuffling them once."""
        spark, counts = folder.spark, counts.select(row, column, "n").toDF(
            "row", "level", "n"
        )
        ranked_levels = add_rank(
            counts.select("level").distinct(), ["level"], output="place"
        )
        levels = Lookup.of(
            ranked_levels.withColumn("band", floor(col("place") / band_columns))
        )
        ordered_counts = sort_array(collect_list(struct("place", "n")))["n"].alias(
            "cells"
        )
        band_rows = (
            counts.join(levels.hinted(), "level")
            .groupBy("band", "row")
            .agg(ordered_counts)
        )
        staging = Folder.for_job(spark, "crosstab")
        band_rows = staging.write("strips", band_rows, by=["band"])

        def write_band(band: int) -> None:
            in_band = col("band") == band
            band_levels = [
                entry.level
                for entry in levels.table.filter(in_band)
                .orderBy("place")
                .take(band_columns)
            ]
            names = column_names(band_levels, [row])
            cell_exprs = (
                f"cells[{index}] AS {quoted(name)}" for index, name in enumerate(names)
            )
            folder.write(
                f"band-{band}",
                band_rows.filter(in_band).selectExpr(
                    f"row AS {quoted(row)}", *cell_exprs
                ),
            )
            entries = [
                {"level": level, "column_name": name}
                for level, name in zip(band_levels, names)
            ]
            schema = f"level {dict(counts.dtypes)['level']}, column_name string"
            staging.write(
                f"index/band={band}", create_small_table(spark, entries, schema)
            )

        n_bands = max(1, -(-levels.table.count() // band_columns))
        run_concurrently(spark, [partial(write_band, band) for band in range(n_bands)])
        folder.write("index", staging.read("index"))
        return cls(folder)

    def index(self) -> DataFrame:
        return self.folder.read("index")

    def band(self, band_id: int) -> DataFrame:
        return self.folder.read(f"band-{band_id}")

    def select(self, levels: Sequence[Any]) -> DataFrame:
        """Return the crosstab for ``levels``, joining only the bands that contain them. Fails on an unknown level."""
        entries = {
            entry.level: entry
            for entry in self.index().filter(col("level").isin(*levels)).collect()
        }
        row = self.band(0).columns[0]
        columns_by_band = defaultdict(list)
        names = column_names(levels, [row])
        for level, name in zip(levels, names):
            columns_by_band[entries[level].band].append(
                col(quoted(entries[level].column_name)).alias(name)
            )
        band_dfs = (
            self.band(band).select(quoted(row), *columns)
            for band, columns in columns_by_band.items()
        )
        return reduce(lambda left, right: left.join(right, row), band_dfs).select(
            *map(quoted, [row, *names])
        )
