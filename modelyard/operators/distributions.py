"""Exact summary statistics, histograms, box plots and density curves for numeric columns.

The input is scanned once to count rows per distinct value, and everything else is derived from those counts.
Duplicate values and skewed groups are pre-aggregated before the first shuffle, and no task holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from modelyard.functions import quoted
from modelyard.operators.frequencies import value_counts
from modelyard.operators.joins import Lookup
from modelyard.operators.ordering import running_sum, value_order
from modelyard.operators.reshaping import Columns, to_named_columns
from modelyard.storage import materialize_with_metric

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std", "minimum", "q1", "median", "q3", "maximum")

_FENCE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12

_MEAN_SQL = "sum(repeats * value) / sum(repeats)"
# Spark has no weighted variance. Covariances are centred as they accumulate, so this form of the weighted sum of
# squared deviations is numerically stable when the mean far exceeds the spread, unlike a raw sum of squares.
_SQUARED_DEVIATIONS_SQL = f"count(*) * (covar_pop(repeats * value, value) - {_MEAN_SQL} * covar_pop(repeats, value))"
_MOMENT_EXPRESSIONS = {
    "n": "sum(repeats)",
    "n_distinct": "count(*)",
    "mean": _MEAN_SQL,
    "std": f"sqrt(try_divide(greatest({_SQUARED_DEVIATIONS_SQL}, 0), sum(repeats) - 1))",
    "minimum": "min(value)",
    "maximum": "max(value)",
}


@dataclass(frozen=True)
class Distribution:
    """Value counts per series, where a series is one column within one group."""

    counts: DataFrame
    series: Sequence[str]
    rows: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Columns, by: Sequence[str] = ()
    ) -> Distribution:
        numeric_columns = {
            name: column.cast("double")
            for name, column in zip(columns, to_named_columns(columns))
        }
        counts = (
            value_counts(df, numeric_columns, by)
            .filter("NOT isnan(value)")
            .withColumnRenamed("n", "repeats")
        )
        materialized, n_rows = materialize_with_metric(counts)
        return cls(materialized, [*by, "column_name"], n_rows)

    def moments(self) -> DataFrame:
        """Compute ``n``, ``n_distinct``, ``mean``, sample ``std``, ``minimum`` and ``maximum`` per series."""
        return self.counts.groupBy(*self.series).agg(
            *_build_aggregates(_MOMENT_EXPRESSIONS)
        )

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Compute the moments and exact quantiles, interpolating linearly between adjacent values."""
        order = value_order(self.counts, ["value"], self.series, self.rows)
        positions = [
            f"({{total}} - 1) * {quantile}D" for quantile in quantiles.values()
        ]
        predicate = " OR ".join(
            f"({{low}} <= ceil({pos}) AND floor({pos}) < {{high}})" for pos in positions
        )
        ranked = running_sum(
            self.counts, "repeats", order, self.series, predicate
        ).groupBy(*self.series)
        quantile_aggs = _build_aggregates(
            {name: _quantile_sql(quantile) for name, quantile in quantiles.items()}
        )
        if not order.tiers:
            return ranked.agg(*_build_aggregates(_MOMENT_EXPRESSIONS), *quantile_aggs)
        return self.moments().join(ranked.agg(*quantile_aggs), list(self.series))

    def density_histogram(self, max_bins: int = 50) -> DataFrame:
        """Compute an equal-width histogram with total area 1, choosing the bin count by the Freedman-Diaconis rule.

        Series with fewer than two distinct values are excluded.
        """
        n = col("n")
        low = col("minimum")
        span = col("maximum") - col("minimum")
        ideal_width = 2 * (col("q3") - col("q1")) / F.pow(n, 1 / 3)
        fd_bins = when(ideal_width > 0, ceil(least(span / ideal_width, lit(max_bins))))
        specs = self.summary().filter("n_distinct > 1")
        specs = specs.withColumn(
            "bins", least(fd_bins.otherwise(floor(sqrt(n))), lit(max_bins)).cast("int")
        )
        spec_columns = [*self.series, "n", "minimum", "maximum", "bins"]
        specs = Lookup.of(specs.select(*spec_columns))

        bins, bin_no = col("bins"), col("bin_no")
        value_bin = least(floor(bins * (col("value") - low) / span), bins - 1).cast(
            "int"
        )
        binned = self._with(specs).select(
            *spec_columns, value_bin.alias("bin_no"), "repeats"
        )
        empty_bins = specs.table.select(
            *spec_columns, explode(sequence(lit(0), bins - 1)), lit(0)
        )
        bin_counts = (
            binned.union(empty_bins)
            .groupBy(*spec_columns, "bin_no")
            .agg(F.sum("repeats").alias("bin_count"))
        )
        width = span / bins
        return bin_counts.select(
            *self.series,
            "bin_no",
            (low + bin_no * width).alias("bin_start"),
            when(bin_no == bins - 1, col("maximum"))
            .otherwise(low + (bin_no + 1) * width)
            .alias("bin_end"),
            "bin_count",
            (col("bin_count") / (n * width)).alias("density"),
        )

    def box_stats(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Compute the quartiles, whiskers and outlier count for a box plot.

        Whiskers are the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
        """
        box_columns = [*self.series, "n", *QUARTILES]
        margin = iqr_multiplier * (col("q3") - col("q1")) + _FENCE_TOLERANCE
        is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
        values = self._with(Lookup.of(self.summary().select(*box_columns)))
        return values.groupBy(*box_columns).agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("repeats"))).alias("n_outliers"),
        )

    def kde(self, n_points: int = 100) -> DataFrame:
        """Estimate Gaussian kernel densities using Scott's rule, on a grid extending three bandwidths past the data.

        Series with fewer than two distinct values are excluded.
        """
        bandwidth = col("std") / F.pow("n", 0.2)
        start = col("minimum") - 3 * bandwidth
        end = col("maximum") + 3 * bandwidth
        grid_columns = {
            "n": "n",
            "width": bandwidth,
            "first": start,
            "step": (end - start) / (n_points - 1),
        }
        grids = Lookup.of(
            self.moments()
            .filter("n_distinct > 1")
            .select(*self.series, *to_named_columns(grid_columns))
        )

        x = col("first") + col("point_no") * col("step")
        distance = (x - col("value")) / col("width")
        pairs = self._with(grids).withColumn(
            "point_no", explode(sequence(lit(0), lit(n_points - 1)))
        )
        kernel_sum = F.sum(col("repeats") * exp(-distance * distance / 2)).alias("mass")
        density = col("mass") / (col("n") * col("width") * math.sqrt(2 * math.pi))
        curves = pairs.groupBy(*self.series, *grid_columns, "point_no").agg(kernel_sum)
        thresholded_density = when(density < _MIN_DENSITY, 0.0).otherwise(density)
        return curves.select(
            *self.series, "point_no", x.alias("x"), thresholded_density.alias("density")
        )

    def _with(self, stats: Lookup) -> DataFrame:
        """Join per-series ``stats`` to the counts, keeping only the series present in ``stats``."""
        return stats.attach(self.counts, self.series).filter(col("n").isNotNull())


def _quantile_sql(quantile: float) -> str:
    """Build SQL that uses cumulative counts to interpolate the value at position ``quantile * (n - 1)``."""
    position = f"((sum_of_group - 1) * {quantile}D)"
    lower, upper = (
        f"max(value) FILTER (WHERE sum_before <= {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def _build_aggregates(expressions: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
