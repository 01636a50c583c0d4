"""Multi-section reports computed from a single table scan.

Each section declares the column combinations it needs, and one aggregation over grouping sets counts the rows for all
of them. Each section then runs on its own pre-aggregated counts, where a row represents ``REPEATS_COLUMN`` source rows.
The frequency, distribution, profile and trend operators give the same results on these counts as on the source table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from modelyard.operators.reshaping import REPEATS_COLUMN, union_rows
from modelyard.storage import Folder

SectionBuilder = Callable[..., DataFrame]
_GROUPING_COLUMN = "grouping_no"
_ROWS_PER_PIECE = 250_000


@dataclass(frozen=True)
class Section:
    """A report table built from each column in ``each`` separately, combined with all the ``by`` columns.

    The counts for one ``each`` column have nulls in the others. A section with several such columns must therefore
    ignore their nulls and must not count rows without filtering on them.
    """

    build: SectionBuilder
    each: Sequence[str]
    by: Sequence[str] = ()

    def __call__(self, table: DataFrame, **options: object) -> DataFrame:
        return self.build(table, **options)


def section(
    each: Sequence[str], by: Sequence[str] = ()
) -> Callable[[SectionBuilder], Section]:
    """Return a decorator that wraps a DataFrame function in a :class:`Section`."""
    return partial(Section, each=each, by=by)


def profile_report(
    df: DataFrame, sections: Mapping[str, Section], out: Folder, rows: int | None = None
) -> dict[str, DataFrame]:
    """Write each section under its name, scanning ``df`` once, and return the stored tables.

    Pass the row count as ``rows`` if a section uses a nearly unique column, such as an ID.
    """
    required_sets = {
        frozenset([column, *spec.by])
        for spec in sections.values()
        for column in spec.each
    }
    counts = GroupingSetCounts.of(df, required_sets, rows)

    def build_section(spec: Section) -> DataFrame:
        return spec(union_rows(counts.by([*spec.by, column]) for column in spec.each))

    return out.write_all(
        {name: partial(build_section, spec) for name, spec in sections.items()}
    )


@dataclass(frozen=True)
class GroupingSetCounts:
    """Row counts for several grouping sets, stored in a table partitioned by grouping ID."""

    table: DataFrame
    groupings: Mapping[frozenset[str], int]

    @classmethod
    def of(
        cls, df: DataFrame, wanted: Collection[frozenset[str]], rows: int | None = None
    ) -> GroupingSetCounts:
        """Count rows per grouping set, skipping subsets of other sets. Hash-partition the input if ``rows`` is large."""
        maximal_sets = sorted(
            sorted(grouping)
            for grouping in wanted
            if not any(grouping < other for other in wanted)
        )
        columns = sorted({name for grouping in maximal_sets for name in grouping})
        # A grouping ID has one bit per column, which is 1 if the grouping set excludes that column.
        ids = (
            sum(
                1 << bit
                for bit, name in enumerate(reversed(columns))
                if name not in grouping
            )
            for grouping in maximal_sets
        )
        groupings = dict(zip(map(frozenset, maximal_sets), ids))
        if rows and rows > _ROWS_PER_PIECE:
            counts_df = _counts_by_piece(
                df.select(columns), groupings, math.ceil(rows / _ROWS_PER_PIECE)
            )
        else:
            grouped = df.groupingSets(maximal_sets, *columns)
            counts_df = grouped.agg(
                count("*").alias(REPEATS_COLUMN),
                F.grouping_id().alias(_GROUPING_COLUMN),
            )
        return cls(
            Folder.for_job(df.sparkSession, "report").write(
                "tallies", counts_df, by=[_GROUPING_COLUMN]
            ),
            groupings,
        )

    def by(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` with their counts in ``REPEATS_COLUMN``. A value combination may appear in several rows."""
        covering_set = min(
            (grouping for grouping in self.groupings if grouping >= set(columns)),
            key=len,
        )
        return self.table.filter(
            col(_GROUPING_COLUMN) == self.groupings[covering_set]
        ).select(*columns, REPEATS_COLUMN)


def _counts_by_piece(
    df: DataFrame, groupings: Mapping[frozenset[str], int], pieces: int
) -> DataFrame:
    """Hash the rows into ``pieces`` partitions and compute partial counts within each one.

    Spark sizes aggregation tasks by compressed bytes, but these mostly null rows take about 30 times as much memory.
    Limiting the partition size bounds that usage. Grouping sets are exploded manually to avoid a second shuffle.
    """

    def build_struct(grouping_set: frozenset[str], grouping_id: int) -> Column:
        values = (
            when(lit(name in grouping_set), col(name)).alias(name)
            for name in df.columns
        )
        return struct(*values, lit(grouping_id).cast("long").alias(_GROUPING_COLUMN))

    bucketed_df = df.withColumn(
        "_piece", pmod(xxhash64(*df.columns), lit(pieces)).cast("int")
    )
    grouping_rows = inline(
        array(*(build_struct(*grouping) for grouping in groupings.items()))
    )
    exploded_df = bucketed_df.repartitionById(pieces, col("_piece")).select(
        "_piece", grouping_rows
    )
    return (
        exploded_df.groupBy(exploded_df.columns)
        .agg(count("*").alias(REPEATS_COLUMN))
        .drop("_piece")
    )
