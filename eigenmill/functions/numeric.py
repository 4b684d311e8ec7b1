"""Helpers for handling undefined values and ties consistently in small, in-memory computations."""

import numpy as np

# Unit-scale values that differ by less than this tolerance are treated as tied; the difference is rounding error.
TIE_DECIMALS = 11
TIE_TOLERANCE = 10.0**-TIE_DECIMALS


def safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    """Return the quotient, or None if either operand is None or the denominator is 0."""
    if numerator is None or not denominator:
        return None
    return float(numerator / denominator)


def stable_argmax(values: np.ndarray) -> np.ndarray:
    """Return the index of the maximum along the last axis, breaking ties by lowest index."""
    return np.argmax(
        values >= values.max(axis=-1, keepdims=True) - TIE_TOLERANCE, axis=-1
    )


def argsort_descending(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort the values in descending order, preserving the order of ties."""
    return np.argsort(-np.round(values, TIE_DECIMALS), kind="stable")


def zero_if_rounding_noise(residual: float, total: float) -> float:
    """Return the residual sum of squares, or 0 if it is within rounding error relative to `total`."""
    return float(residual) if residual > total * TIE_TOLERANCE / 10 else 0.0
