"""Deterministic sampling based only on row keys, so results are stable across retries and repartitioning."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from eigenmill.functions.columns import number, quote
from eigenmill.settings import SEED

TRAIN = "train"
TEST = "test"

# P(X <= i) for a Poisson variable with mean 1; the probability mass beyond the last entry is below 1e-9.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(i) for i in range(12)))


def assign_split(key: str, train_fraction: float = 0.7, seed: int = SEED) -> Column:
    """Return 'train' if the MD5 of '<seed>:<key>' is in the lowest `train_fraction` of the hash range, else 'test'."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"the training share must lie strictly between 0 and 1, not {train_fraction}"
        )
    threshold = min(math.ceil(train_fraction * 2**32), 2**32 - 1)
    hash_sql = f"md5(concat('{seed:d}:', string({quote(key)})))"
    return F.expr(f"if({hash_sql} < '{threshold:08x}', '{TRAIN}', '{TEST}')")


def assign_fold(key: str, num_folds: int) -> Column:
    """Return the zero-based cross-validation fold for an integer key."""
    return F.expr(f"int(pmod({quote(key)}, {num_folds:d}))")


def uniform(*keys: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniform pseudorandom number in [0, 1)."""
    hash_sql = f"xxhash64({seed:d}, {', '.join(map(quote, keys))})"
    return F.expr(f"shiftrightunsigned({hash_sql}, 11) / {number(2**53)}")


def poisson_count(draw: str) -> Column:
    """Convert a uniform column to a Poisson(1) count: the number of times the row appears in a bootstrap sample."""
    when_clauses = " ".join(
        f"WHEN {quote(draw)} < {number(p)} THEN {i}" for i, p in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(_POISSON_CDF)} END")
