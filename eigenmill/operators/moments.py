"""Counts, means and covariances in one distributed pass.

Principal components, correlations and every linear model need nothing else from the rows. The pass adds
up plain products, which combine on the map side and cost a tenth of pairwise `covar_pop`. Such sums lose
digits when a column's mean dwarfs its spread, so they are taken about an origin, and the pass is repeated
about the true means if that origin proves too far off.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions import blocks
from eigenmill.functions.columns import (
    null_to_nan_sql,
    select_columns,
    quote,
    require_numeric,
)
from eigenmill.sources.tables import collect_bounded

MAX_GROUPS = 10_000
MAX_SUMS = 1_000_000
# Whole-stage code generation takes 100 aggregates; wider inputs use a matrix product per Arrow batch.
MAX_CODEGEN_WIDTH = 12

_ORIGIN_SAMPLE_ROWS = 31
# An origin this many standard deviations from the mean costs four of the sixteen digits.
_MAX_ORIGIN_OFFSET = 100
# A spread below either share, of the raw squares or of the mean, is rounding noise around a constant.
_SQUARES_NOISE_TOLERANCE = 1e-10
_MEAN_NOISE_TOLERANCE = 1e-15


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, column means and centred cross-products (`scatter`) of a set of rows."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Self:
        width = len(columns)
        return cls(tuple(columns), 0, np.zeros(width), np.zeros((width, width)))

    @classmethod
    def from_sums(
        cls, columns: Sequence[str], sums: Sequence[float], origin: np.ndarray
    ) -> Self:
        """From the `product_sums` of rows that had `origin` subtracted."""
        if not sums[0]:
            return cls.empty(columns)
        if not np.isfinite(sums).all():
            raise FitError(
                f"columns {list(columns)} hold null, NaN, infinite or overflowing values"
            )
        count, mean, scatter = moments_from_sums(np.asarray(sums), origin)
        return cls(tuple(columns), int(count), mean, scatter)

    @classmethod
    def from_dict(cls, saved: dict) -> Self:
        return cls(
            tuple(saved["columns"]),
            saved["count"],
            np.array(saved["mean"]),
            np.array(saved["scatter"]),
        )

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.scatter) / max(self.count, 1))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations, with a zero row and column for a constant column."""
        return scatter_to_correlation(self.scatter)

    def pearson(self, a: str, b: str) -> float | None:
        """The correlation of two columns; None if either is constant."""
        pair = self.select([a, b])
        return float(pair.correlation[0, 1]) if pair.std.all() else None

    def select(self, columns: Sequence[str]) -> Self:
        at = [self.columns.index(name) for name in columns]
        return type(self)(
            tuple(columns), self.count, self.mean[at], self.scatter[np.ix_(at, at)]
        )

    def __add__(self, other: Self) -> Self:
        """The moments of both sets of rows together (Chan, Golub and LeVeque 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        gap = other.mean - self.mean
        mean = self.mean + gap * (other.count / count)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(gap, gap) * (self.count * other.count / count)
        )
        return type(self)(
            self.columns,
            count,
            mean,
            _denoise_scatter(scatter, count * (_MEAN_NOISE_TOLERANCE * mean) ** 2),
        )


def merge_moments(parts: Iterable[Moments], columns: Sequence[str]) -> Moments:
    """The moments of several disjoint sets of rows together."""
    return reduce(add, parts, Moments.empty(columns))


def rough_centre(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """A cheap origin near the data. It affects only how many passes `summarize` needs."""
    require_numeric(df, columns)
    seen = np.array(
        select_columns(df, columns).take(_ORIGIN_SAMPLE_ROWS), dtype=float
    ).reshape(-1, len(columns))
    seen = seen[np.isfinite(seen).all(axis=1)]
    return np.median(seen, axis=0) if len(seen) else np.zeros(len(columns))


def compute_moments(
    df: DataFrame, columns: Sequence[str], origin: np.ndarray | None = None
) -> Moments:
    """The moments of all rows. Raises `FitError` on a null, NaN or infinite value."""
    return merge_moments(
        compute_grouped_moments(df, columns, None, origin=origin).values(), columns
    )


def compute_grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: str | None,
    *,
    weight: str | None = None,
    origin: np.ndarray | None = None,
    max_groups: int = MAX_GROUPS,
    max_sums: int = MAX_SUMS,
) -> dict[Hashable, Moments]:
    """The moments of each of a few groups, such as folds or months; an absent group reads as empty.

    `weight` names an integer column that says how many times each row counts. `TooLargeError` is raised for more
    than `max_groups` groups of narrow rows, or if the groups of wide rows have more than `max_sums` sums in all.
    """
    require_numeric(df, columns)
    names = [f"x{i}" for i in range(len(columns))]
    add_up, limit = (
        (_aggregate_sums_sql, max_groups)
        if len(columns) <= MAX_CODEGEN_WIDTH
        else (_aggregate_sums_arrow, max_sums)
    )

    def sums_about(point: np.ndarray) -> dict[Hashable, Sequence[float]]:
        shifted = df.selectExpr(
            f"{quote(by) if by else 0} AS part",
            f"double({quote(weight) if weight else 1}) AS weight",
            *(
                f"{null_to_nan_sql(source, x)} AS {name}"
                for source, x, name in zip(columns, point, names)
            ),
        )
        return add_up(
            shifted, names, limit, grouped=by is not None, weighted=weight is not None
        )

    return compute_stable_moments(columns, sums_about, origin)


def compute_stable_moments(
    columns: Sequence[str],
    sums_about: Callable[[np.ndarray], dict[Hashable, Sequence[float]]],
    origin: np.ndarray | None = None,
) -> dict[Hashable, Moments]:
    """Run a pass that returns product sums per group, and once more if its origin cost precision."""

    def moments_about(point: np.ndarray) -> dict[Hashable, Moments]:
        return {
            key: Moments.from_sums(columns, sums, point)
            for key, sums in sums_about(point).items()
        }

    origin = np.zeros(len(columns)) if origin is None else origin
    groups = moments_about(origin)
    overall = merge_moments(groups.values(), columns)
    if (
        overall.count
        and (np.abs(overall.mean - origin) > _MAX_ORIGIN_OFFSET * overall.std).any()
    ):
        groups = moments_about(overall.mean)
    return defaultdict(lambda: Moments.empty(columns), groups)


def product_sums_sql(names: Sequence[str], weight: str | None = None) -> str:
    """SQL for the upper triangle, row by row, of the summed outer products of (1, x1, ..., xd)."""
    quoted = [quote(name) for name in names]
    products = [
        *quoted,
        *(f"{a} * {b}" for i, a in enumerate(quoted) for b in quoted[i:]),
    ]
    count, factor = (
        (f"sum({quote(weight)})", f"{quote(weight)} * ") if weight else ("count(*)", "")
    )
    return f"array(double({count}), {', '.join(f'sum({factor}{product})' for product in products)})"


def block_product_sums(
    block: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """What `product_sums` computes, for one NumPy block."""
    design = np.column_stack([np.ones(len(block)), block])
    products = design.T @ (design if weights is None else design * weights[:, None])
    return products[np.triu_indices(len(products))]


def moments_from_sums(
    sums: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and scatter from product sums. Leading axes are kept, so many groups go at once."""
    width = origin.shape[-1]
    count = sums[..., :1]
    first = sums[..., 1 : width + 1]
    rows, columns = np.triu_indices(width)
    squares = np.empty((*sums.shape[:-1], width, width))
    squares[..., rows, columns] = squares[..., columns, rows] = sums[..., width + 1 :]
    mean = origin + first / count
    scatter = squares - _outer(first) / count[..., None]
    noise = (
        _SQUARES_NOISE_TOLERANCE * _diagonal(squares)
        + count * (_MEAN_NOISE_TOLERANCE * mean) ** 2
    )
    return count[..., 0], mean, _denoise_scatter(scatter, noise)


def scatter_to_correlation(scatter: np.ndarray) -> np.ndarray:
    """Correlation matrices from scatter matrices; a constant column gets zeros."""
    squares = _diagonal(scatter)
    result = np.clip(
        scatter / _outer(np.sqrt(np.where(squares > 0, squares, 1))), -1, 1
    )
    at = np.arange(scatter.shape[-1])
    result[..., at, at] = squares > 0
    return result


def sum_partial_vectors(
    partials: DataFrame, length: int, max_sums: int = MAX_SUMS
) -> dict[Hashable, np.ndarray]:
    """Add up per-task vectors (`sums`) for each `part`, spreading the positions over the cluster."""
    totals = (
        partials.selectExpr("part", "posexplode(sums)")
        .groupBy("part", "pos")
        .agg(F.sum("col"))
    )
    vectors: dict[Hashable, np.ndarray] = defaultdict(lambda: np.zeros(length))
    for part, position, total in collect_bounded(
        totals, max(length, max_sums), "sums over all groups"
    ):
        vectors[part][position] = total
    return vectors


def _aggregate_sums_sql(
    shifted: DataFrame, names: Sequence[str], limit: int, grouped: bool, weighted: bool
) -> dict:
    sums = F.expr(product_sums_sql(names, "weight" if weighted else None))
    if not grouped:
        return {0: shifted.agg(sums).first()[0]}
    return dict(collect_bounded(shifted.groupBy("part").agg(sums), limit, "groups"))


def _aggregate_sums_arrow(
    shifted: DataFrame, names: Sequence[str], limit: int, grouped: bool, weighted: bool
) -> dict:
    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[pa.Scalar, np.ndarray] = {}
        for batch in batches:
            block = blocks.from_columns(batch, names)
            weights = np.asarray(batch["weight"])
            parts = pc.dictionary_encode(batch["part"], null_encoding="encode")
            for code, part in enumerate(parts.dictionary):
                rows = np.asarray(parts.indices) == code if grouped else slice(None)
                sums = block_product_sums(
                    block[rows], weights[rows] if weighted else None
                )
                totals[part] = totals.get(part, 0) + sums
        for part, sums in totals.items():
            yield pa.record_batch(
                {
                    "part": pa.repeat(part, 1),
                    "sums": blocks.matrix_to_list_array(sums[None]),
                }
            )

    schema = (
        f"part {shifted.schema['part'].dataType.simpleString()}, sums array<double>"
    )
    return sum_partial_vectors(
        shifted.mapInArrow(add_batches, schema),
        (len(names) + 1) * (len(names) + 2) // 2,
        limit,
    )


def _outer(vectors: np.ndarray) -> np.ndarray:
    return vectors[..., :, None] * vectors[..., None, :]


def _diagonal(matrices: np.ndarray) -> np.ndarray:
    return np.diagonal(matrices, axis1=-2, axis2=-1)


def _denoise_scatter(scatter: np.ndarray, noise: np.ndarray) -> np.ndarray:
    return np.where(_outer(_diagonal(scatter) > noise), scatter, 0.0)
