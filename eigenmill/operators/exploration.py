"""Compute box plot, histogram and scatter plot statistics over the full dataset."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import (
    all_finite,
    bin_sql,
    null_if_not_finite,
    quote,
    require_numeric,
)
from eigenmill.operators.profiling import compute_column_ranges, aggregate_per_column
from eigenmill.sources.storage import cached
from eigenmill.sources.tables import create_local_df

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = 1.5
_SEARCH_BINS = 2048


class _RankSearch(NamedTuple):
    """Search interval [low, high] for the value at a zero-based rank. `below` counts values less than `low`."""

    low: float
    high: float
    below: int


def boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact interpolated quartiles, whiskers and outlier counts for each column with a finite value.

    Spark's exact `percentile` collects all of a column's values in one task. This function instead finds the
    quartiles by iteratively refining histograms of value counts, which avoids sorting or collecting the data.
    """
    require_numeric(df, columns)
    values = df.selectExpr(
        f"posexplode(array({', '.join(f'double({quote(name)})' for name in columns)}))"
    )
    value_counts = (
        values.toDF("position", "value")
        .filter(all_finite(["value"]))
        .groupBy("position", "value")
        .count()
    )
    with cached(value_counts) as counts:
        stats = (
            counts.groupBy("position")
            .agg(F.sum("count"), F.min("value"), F.max("value"))
            .collect()
        )
        quartile_ranks = {
            position: [p * (n - 1) for p in QUARTILES] for position, n, _, _ in stats
        }
        searches = {
            (position, rank): _RankSearch(low, high, 0)
            for position, _, low, high in stats
            for fractional_rank in quartile_ranks[position]
            for rank in (math.floor(fractional_rank), math.ceil(fractional_rank))
        }
        value_by_rank = _values_at_ranks(counts, searches)

        def interpolate(position: int, rank: float) -> float:
            lower = value_by_rank[position, math.floor(rank)]
            upper = value_by_rank[position, math.ceil(rank)]
            return lower + (upper - lower) * (rank % 1)

        quartiles = {
            pos: [interpolate(pos, rank) for rank in quartile_ranks[pos]]
            for pos in quartile_ranks
        }
        tails = _whiskers_and_outliers(counts, quartiles) if quartiles else {}
    return create_local_df(
        df.sparkSession,
        (
            (columns[position], n, *quartiles[position], *tails[position])
            for position, n, _, _ in sorted(stats)
        ),
        "column_name string, n_values bigint, q1 double, q2 double, q3 double, whisker_low double, "
        "whisker_high double, outliers_low bigint, outliers_high bigint",
    )


def boxplot_stats_approx(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.005,
) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per group and column with a finite value.

    Quantile sketches are merged map-side, so each group costs one small sketch per task regardless of its size.
    """
    require_numeric(df, columns)
    aggregations = {
        "n_values": "count({x})",
        "min_value": "double(min({x}))",
        "q": f"percentile_approx(double({{x}}), array{QUARTILES}, {math.ceil(1 / rank_error)})",
        "max_value": "double(max({x}))",
    }
    stats_df = aggregate_per_column(
        null_if_not_finite(df, columns), columns, aggregations, label="feature", by=by
    )
    quartiles = (f"q[{i}] AS q{i + 1}" for i in range(len(QUARTILES)))
    output_exprs = (
        *map(quote, by),
        "feature",
        "n_values",
        "min_value",
        *quartiles,
        "max_value",
    )
    return stats_df.filter("n_values > 0").selectExpr(*output_exprs)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count values in equal-width bins, including empty bins, for each column with a finite value.

    Bins include their lower edge. The last bin also includes the maximum.
    """
    ranges = compute_column_ranges(df, columns)
    counts = {}
    if ranges:
        bin_exprs = ", ".join(
            bin_sql(name, *bounds, bins) for name, bounds in ranges.items()
        )
        binned = null_if_not_finite(df, ranges).selectExpr(
            f"posexplode(array({bin_exprs})) AS (position, bin)"
        )
        counts = {
            (row[0], row[1]): row[2]
            for row in binned.groupBy("position", "bin").count().collect()
        }
    rows = (
        (
            name,
            i,
            low + i * (high - low) / bins,
            low + (i + 1) * (high - low) / bins,
            counts.get((position, i), 0),
        )
        for position, (name, (low, high)) in enumerate(ranges.items())
        for i in range(bins)
    )
    schema = (
        "column_name string, bin int, bin_low double, bin_high double, n_values bigint"
    )
    return create_local_df(df.sparkSession, rows, schema)


def scatter_bins(
    df: DataFrame, predictors: Sequence[str], target: str, bins: int = 20
) -> DataFrame:
    """Bin each predictor against the target in a 2D grid and return the count and means of each non-empty cell."""
    columns = [*predictors, target]
    require_numeric(df, columns)
    complete_df = df.filter(all_finite(columns))
    ranges = compute_column_ranges(complete_df, columns)
    bin_exprs = {
        name: bin_sql(name, *ranges.get(name, (0, 0)), bins) for name in columns
    }
    points = ", ".join(
        f"struct({bin_exprs[name]} AS x_bin, double({quote(name)}) AS x)"
        for name in predictors
    )
    return (
        complete_df.selectExpr("*", f"{bin_exprs[target]} AS _y_bin")
        .selectExpr(
            f"posexplode(array({points}))",
            "_y_bin AS y_bin",
            f"double({quote(target)}) AS y",
        )
        .groupBy("pos", "col.x_bin", "y_bin")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("col.x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
        .select(F.get(F.lit(list(predictors)), "pos").alias("predictor"), "*")
        .drop("pos")
    )


def _values_at_ranks(
    counts: DataFrame, searches: Mapping[tuple[int, int], _RankSearch]
) -> dict[tuple[int, int], float]:
    """Find the value at each (column position, rank). Each pass narrows every search interval to one bin."""
    searches = dict(searches)
    while ranges := sorted(
        {(key[0], s.low, s.high) for key, s in searches.items() if s.low < s.high}
    ):
        histograms = _histograms_for_ranges(counts, ranges)
        for (position, rank), (low, high, n_below) in list(searches.items()):
            for bin_low, bin_high, count in histograms[position, low, high]:
                if n_below + count > rank:
                    searches[position, rank] = _RankSearch(bin_low, bin_high, n_below)
                    break
                n_below += count
    return {key: search.low for key, search in searches.items()}


def _histograms_for_ranges(
    counts: DataFrame, ranges: Iterable[tuple[int, float, float]]
) -> dict[tuple, list]:
    """Map each (column position, low, high) range to its sorted non-empty bins, as (min, max, count)."""
    ranges_df = create_local_df(
        counts.sparkSession, ranges, "position int, low double, high double"
    )
    # Halve before subtracting to avoid overflow with very large doubles.
    bin_index = F.expr(
        f"int((value / 2 - low / 2) / (high / 2 - low / 2) * {_SEARCH_BINS})"
    )
    rows = (
        counts.join(F.broadcast(ranges_df), "position")
        .filter("value BETWEEN low AND high")
        .groupBy("position", "low", "high", bin_index)
        .agg(F.min("value"), F.max("value"), F.sum("count"))
        .collect()
    )
    histograms = defaultdict(list)
    for row in sorted(rows):
        histograms[row[:3]].append(row[4:])
    return histograms


def _whiskers_and_outliers(
    counts: DataFrame, quartiles: Mapping[int, Sequence[float]]
) -> dict[int, tuple]:
    fences = (
        (
            position,
            q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1),
            q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1),
        )
        for position, (q1, _, q3) in quartiles.items()
    )
    fences_df = create_local_df(
        counts.sparkSession, fences, "position int, low double, high double"
    )
    aggregations = (
        "min(value) FILTER (WHERE value >= low)",
        "max(value) FILTER (WHERE value <= high)",
        "sum(if(value < low, count, 0))",
        "sum(if(value > high, count, 0))",
    )
    stats_df = (
        counts.join(F.broadcast(fences_df), "position")
        .groupBy("position")
        .agg(*map(F.expr, aggregations))
    )
    return {row[0]: row[1:] for row in stats_df.collect()}
