"""PCA of wide input held in one array column, such as spectra or embeddings.

One expression per weight would be far too many here, so tasks multiply whole Arrow batches. Only arrays
with exactly `width` finite values count.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, NumericType, StructType

from eigenmill.errors import FitError, SchemaError
from eigenmill.functions import blocks
from eigenmill.functions.columns import column, select_columns, require_columns
from eigenmill.operators.moments import (
    sum_partial_vectors,
    block_product_sums,
    compute_stable_moments,
)
from eigenmill.operators.pca import ComponentChoice, PcaModel, normalize_axis_signs
from eigenmill.operators.point_cloud import PointCloud
from eigenmill.settings import SEED

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class LeadingAxes:
    """Estimated leading axes (rows), with the exact share of the variance that lies along each."""

    n_rows: int
    axes: np.ndarray
    ratios: np.ndarray
    passes: int
    converged: bool


def fit_array_pca(
    df: DataFrame, values: str, width: int, n_components: ComponentChoice = None
) -> PcaModel:
    """The exact fit, from one pass that adds up a width x width matrix per task."""
    arrays = _filter_by_length(df, values, width, [])

    def sums_about(origin: np.ndarray) -> dict:
        def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = block_product_sums(np.empty((0, width)))
            for batch in batches:
                sums += block_product_sums(
                    _extract_finite_rows(batch, values, width)[1] - origin
                )
            yield pa.record_batch(
                {
                    "part": pa.array([0], pa.int32()),
                    "sums": blocks.matrix_to_list_array(sums[None]),
                }
            )

        partials = arrays.mapInArrow(add_batches, "part int, sums array<double>")
        return sum_partial_vectors(partials, (width + 1) * (width + 2) // 2)

    positions = [f"{values}[{i}]" for i in range(width)]
    return PcaModel.from_moments(
        compute_stable_moments(positions, sums_about)[0], n_components
    )


def project_arrays(
    model: PcaModel, df: DataFrame, values: str, keep: Sequence[str]
) -> DataFrame:
    """The `keep` columns of each complete row, its `scores`, and the `squared_error` they leave."""
    scaler, axes = model.scaler, model.kept_axes

    def project(block: np.ndarray) -> list[pa.Array]:
        scaled = scaler.apply(block)
        scores = scaled @ axes.T
        scaled -= scores @ axes
        return [
            blocks.matrix_to_list_array(scores),
            pa.array(np.einsum("ij,ij->i", scaled, scaled)),
        ]

    added = (
        StructType()
        .add("scores", ArrayType(DoubleType()))
        .add("squared_error", DoubleType())
    )
    return _map_finite_rows(df, values, len(model.features), keep, project, added)


def reconstruct_arrays(
    model: PcaModel, df: DataFrame, scores: str, keep: Sequence[str]
) -> DataFrame:
    """Undo `compress_arrays`: the `keep` columns and the array as `rebuilt` in its original units."""
    mean = model.scaler.mean
    weights = model.kept_axes * model.scaler.std

    def rebuild(block: np.ndarray) -> list[pa.Array]:
        return [blocks.matrix_to_list_array(block @ weights + mean)]

    added = StructType().add("rebuilt", ArrayType(DoubleType()))
    return _map_finite_rows(df, scores, model.n_components, keep, rebuild, added)


def fit_randomized_pca(
    df: DataFrame,
    values: str,
    width: int,
    n_components: int,
    *,
    oversampling: int = 16,
    tolerance: float = 1e-3,
    max_passes: int = 100,
    seed: int = SEED,
) -> LeadingAxes:
    """Leading axes by randomized subspace iteration (Halko, Martinsson and Tropp 2011).

    The width x width matrix is never formed: a pass costs, and returns, only width x (n_components +
    oversampling). Passes stop once each axis is an eigenvector up to the relative `tolerance`.
    """
    if not 1 <= n_components <= width:
        raise ValueError(f"n_components is 1 to {width}, not {n_components}")
    arrays = _filter_by_length(df, values, width, [])
    with PointCloud(
        arrays, width, lambda batch: _extract_finite_rows(batch, values, width)[1]
    ) as cloud:
        if cloud.count < 2:
            raise FitError(
                f"principal components need at least two complete rows, found {cloud.count}"
            )
        mean, std = cloud.mean_and_std()
        if not std.any():
            raise FitError("principal components need a feature that is not constant")
        inverse = np.divide(1, std, out=np.zeros(width), where=std > 0)[:, None]
        image = np.random.default_rng(seed).standard_normal(
            (width, min(width, n_components + oversampling))
        )
        passes, converged = 0, False
        while not converged and passes < max_passes:
            basis = np.linalg.qr(image).Q
            image = (
                inverse
                * cloud.total(_scatter_matmul, mean, basis * inverse)
                / cloud.count
            )
            variances, rotation = np.linalg.eigh(basis.T @ image)
            variances, rotation = (
                variances[::-1][:n_components],
                rotation[:, ::-1][:, :n_components],
            )
            axes = basis @ rotation
            misfit = np.linalg.norm(image @ rotation - axes * variances, axis=0)
            passes, converged = passes + 1, bool(
                (misfit <= tolerance * variances + 1e-10).all()
            )
    if not converged:
        log.warning(
            "subspace iteration stopped after %d passes without converging", passes
        )
    ratios = np.maximum(variances, 0) / np.count_nonzero(std)
    return LeadingAxes(
        cloud.count, normalize_axis_signs(axes.T), ratios, passes, converged
    )


def _scatter_matmul(
    block: np.ndarray, mean: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    centred = block - mean
    return centred.T @ (centred @ vectors)


def _filter_by_length(
    df: DataFrame, values: str, width: int, keep: Sequence[str]
) -> DataFrame:
    require_columns(df, [values, *keep])
    kind = df.schema[values].dataType
    if not (isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType)):
        raise SchemaError(f"column {values!r} is not an array of numbers")
    return select_columns(df, [*keep, values]).filter(F.size(column(values)) == width)


def _extract_finite_rows(
    batch: pa.RecordBatch, values: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of the batch are finite throughout, and their block."""
    block = blocks.list_array_to_matrix(batch[values], width)
    finite = np.isfinite(block).all(axis=1)
    return finite, block[finite]


def _map_finite_rows(
    df: DataFrame,
    values: str,
    width: int,
    keep: Sequence[str],
    compute: Callable[[np.ndarray], list[pa.Array]],
    added: StructType,
) -> DataFrame:
    names = [*keep, *added.names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            finite, block = _extract_finite_rows(batch, values, width)
            yield pa.record_batch(
                [*(batch[name].filter(finite) for name in keep), *compute(block)],
                names=names,
            )

    schema = StructType([*(df.schema[name] for name in keep), *added])
    return _filter_by_length(df, values, width, keep).mapInArrow(apply, schema)
