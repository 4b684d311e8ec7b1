"""Upper-tail probabilities of the t, F and chi-squared distributions, for test statistics aggregated in Spark.

The expansions follow the NIST Digital Library of Mathematical Functions, sections 8.7, 8.9 and 8.17.
"""

import math
from collections.abc import Iterator
from itertools import count

SIGNIFICANCE = 0.05
MIN_REPORTED_P_VALUE = 1e-9

_PRECISION = 1e-15
_TINY = 1e-300
# Above this ratio of denominator to numerator degrees of freedom, approximate F with a scaled chi-squared.
_CHI2_LIMIT = 1e9


def zero_negligible_p_value(p_value: float | None) -> float | None:
    """Round p-values below `MIN_REPORTED_P_VALUE` to 0 for reporting."""
    return 0.0 if p_value is not None and p_value < MIN_REPORTED_P_VALUE else p_value


def chi2_p_value(statistic: float | None, dof: float) -> float | None:
    """Return P(X > statistic) for a chi-squared distribution, or None if the statistic is undefined."""
    if statistic is None or dof <= 0:
        return None
    if statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    factor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return factor / _continued_fraction(
            x + 1 - a, ((i * (a - i), x + 2 * i + 1 - a) for i in count(1))
        )
    term = series = 1 / a
    while term > series * _PRECISION:
        a += 1
        term *= x / a
        series += term
    return 1 - factor * series


def f_p_value(statistic: float | None, dof1: float, dof2: float) -> float | None:
    """Return P(X > statistic) for an F distribution, or None if the statistic is undefined."""
    if statistic is None or dof1 <= 0 or dof2 <= 0:
        return None
    if dof2 > _CHI2_LIMIT * dof1:
        return chi2_p_value(statistic * dof1, dof1)
    odds = statistic * dof1 / dof2
    if odds < _TINY:
        return 1.0
    a, b, x = dof2 / 2, dof1 / 2, 1 / (1 + odds)
    factor = math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    )
    if x < (a + 1) / (a + b + 2):
        return factor / (a * _continued_fraction(1.0, _beta_terms(a, b, x)))
    return 1 - factor / (b * _continued_fraction(1.0, _beta_terms(b, a, odds * x)))


def t_p_value(statistic: float | None, dof: float) -> float | None:
    """Return the two-sided p-value for Student's t distribution, or None if the statistic is undefined."""
    return None if statistic is None else f_p_value(statistic**2, 1, dof)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for the two large terms; subtracting them directly causes catastrophic cancellation.
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(large + small) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (large + small))


def _beta_terms(a: float, b: float, x: float) -> Iterator[tuple[float, float]]:
    for m in count():
        yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
        yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) using Lentz's method."""
    value, c, d, delta = b0, b0, 0.0, 0.0
    while abs(delta - 1) > _PRECISION:
        a, b = next(terms)
        d = 1 / (b + a * d or _TINY)
        c = b + a / c or _TINY
        delta = c * d
        value *= delta
    return value
