"""Versioned prediction files (CSV with a header). Each write publishes a version that fully replaces the previous one."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif
from pyspark.sql.types import StructType

from modelyard.operators.joins import update_columns_by_key
from modelyard.operators.reshaping import Columns, to_named_columns
from modelyard.sources.csv_files import DIALECT, HeaderMapping, find_column_indices
from modelyard.sources.csv_records import CsvRecords, unquoted
from modelyard.storage import Folder, VersionedOutput

log = logging.getLogger(__name__)


def write_predictions(
    df: DataFrame,
    path: str,
    columns: Columns,
    *,
    per: str | None = None,
    single_file: bool = False,
) -> str:
    """Write ``columns`` as a new version and return its directory. The first column must be the ID.

    Pass a mapping to rename columns in the header. ``per`` names a column to partition the output by.
    ``single_file`` writes one file per directory, sorted by ID. Each file is written by a single task, so use it
    only for results small enough to upload manually.
    """
    partition_cols = [per] if per else []
    output_df = df.select(*to_named_columns(columns), *partition_cols)
    if single_file:
        repartitioned_df = (
            output_df.repartition(per) if per else output_df.repartition(1)
        )
        output_df = repartitioned_df.sortWithinPartitions(
            *partition_cols, output_df.columns[0]
        )
    return _publish_version(output_df, path, partition_cols)


def read_predictions(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of the predictions at ``path``. If ``schema`` is omitted, columns are strings."""
    return spark.read.options(**DIALECT).csv(
        VersionedOutput(Folder(spark, path)).current(), schema
    )


@dataclass(frozen=True)
class Template:
    """A user-supplied CSV of IDs and placeholders. Submissions preserve its header, rows, order and other columns."""

    rows: DataFrame
    header: Sequence[str]
    places: Mapping[str, int]
    """Header indices by column name: the ID first, followed by the prediction columns."""

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        headings: HeaderMapping | None = None,
    ) -> Template:
        """Read a template. ``columns`` lists the ID column followed by the prediction columns.

        Fails if a column is missing or the files have different headers.
        """
        records = CsvRecords.read(spark, path)
        file, header = records.first_header()
        if len(records.layouts) > 1:
            raise ValueError(f"the files of the template {path} have different headers")
        return cls(
            _numbered_cells(records),
            header,
            dict(zip(columns, find_column_indices(header, columns, headings, file))),
        )

    def submit(self, predictions: DataFrame, path: str) -> DataFrame:
        """Merge predictions into the template by ID and write the submission. File names sort in template row order.

        Unmatched rows keep their placeholders. Returns the ID, the prediction columns and a 1-based ``row_no``,
        read back from the written files.
        """
        id_col, *prediction_cols = self.places
        cell_names = {name: f"cell{index}" for name, index in self.places.items()}
        typed_cols = {
            name: col(cell).try_cast(predictions.schema[name].dataType)
            for name, cell in cell_names.items()
        }
        updates_df = predictions.select(
            *to_named_columns(
                {
                    "id": id_col,
                    **{
                        cell_names[name]: col(name).cast("string")
                        for name in prediction_cols
                    },
                }
            )
        )
        merged_df = update_columns_by_key(
            self.rows.withColumn("id", typed_cols[id_col]), updates_df, ["id"]
        ).orderBy("row_no")
        version_path = _publish_version(
            merged_df.drop("id", "row_no").toDF(*self.header), path
        )
        return _numbered_cells(
            CsvRecords.read(merged_df.sparkSession, version_path)
        ).select(*to_named_columns(typed_cols), "row_no")


def _numbered_cells(records: CsvRecords) -> DataFrame:
    indices = range(len(records.first_header()[1]))
    cells = {
        f"cell{index}": nullif(unquoted(get("fields", index)), lit(""))
        for index in indices
    }
    return records.numbered().select("row_no", *to_named_columns(cells))


def _publish_version(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> str:
    writer = df.write.options(**DIALECT).partitionBy(*partition_cols)
    version_path = VersionedOutput(Folder(df.sparkSession, path)).publish(writer.csv)
    log.info("predictions are in %s", version_path)
    return version_path
