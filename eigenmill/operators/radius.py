"""Select the radius for density-based clustering at the knee of the k-distance curve (Ester et al. 1996)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, select_columns
from eigenmill.operators.cumulative import running_totals
from eigenmill.operators.neighbours import nearest_neighbours
from eigenmill.sources.storage import cached, checkpoint_with_shuffle_cleanup

# Doubles span about 2,100 powers of two on either side of zero, so the bin count is bounded regardless of row count.
_BINS_PER_DOUBLING = 32


def compute_k_distances(
    df: DataFrame, key: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return each complete row's `k_distance`: the smallest radius containing `k` rows, itself included.

    The distance is null if there are fewer than `k` complete rows.
    """
    with cached(
        select_columns(df, [key, *features]).withColumn("_unused", F.lit(0))
    ) as points:
        neighbours_df = nearest_neighbours(
            points, points, key, features, "_unused", k, standardize=False
        )
    return neighbours_df.select(
        column(key), F.get("neighbours.distance", k - 1).alias("k_distance")
    )


def find_knee(df: DataFrame, value_col: str) -> float | None:
    """Return the value whose empirical CDF most exceeds its min-max normalized value; ties go to the smallest."""
    values_df = df.select(column(value_col).alias("value")).dropna()
    bins = _compute_log_histogram(values_df)
    if not bins:
        return None
    bin_mins, bin_maxes, counts = zip(*bins)
    low = bin_mins[0]
    high = bin_maxes[-1]
    total = sum(counts)
    if low == high:
        return low

    def compute_cdf_gap(x, cumulative_count):
        return (x - float(low)) / float(high - low) - cumulative_count / total

    # A bin's minimum and cumulative count give a lower bound on the gap within it, so only a few bins need sorting.
    lower_bounds, gaps_at_max = (
        compute_cdf_gap(np.array(edges, dtype=float), np.cumsum(counts))
        for edges in (bin_mins, bin_maxes)
    )
    first_bin, last_bin = np.flatnonzero(~(lower_bounds > gaps_at_max.min()))[[0, -1]]
    candidate_df = values_df.filter(
        F.col("value").between(bin_mins[first_bin], bin_maxes[last_bin])
    )
    cumulative_df = running_totals(
        candidate_df.groupBy("value").count(), F.col("value"), ["count"]
    )
    return (
        cumulative_df.orderBy(
            compute_cdf_gap(
                F.col("value"), F.col("count_so_far") + sum(counts[:first_bin])
            ),
            "value",
        )
        .first()
        .value
    )


def choose_radius(
    df: DataFrame, key: str, features: Sequence[str], min_samples: int
) -> DataFrame:
    """Compute the k-distances for `min_samples` and add their knee as a constant `radius` column."""
    distances = checkpoint_with_shuffle_cleanup(
        compute_k_distances(df, key, features, min_samples)
    )
    return distances.withColumn(
        "radius", F.lit(find_knee(distances, "k_distance")).cast("double")
    )


def _compute_log_histogram(df: DataFrame) -> list[tuple[float, float, int]]:
    """Return the sorted (min, max, count) of each `value` bin. Log-scale bins avoid having to compute the range first."""
    bin_index = F.rint(
        F.log2(F.abs(F.col("value").cast("double"))) * _BINS_PER_DOUBLING
    )
    bins = df.groupBy(F.signum("value"), bin_index).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    return sorted(row[2:] for row in bins.collect())
