"""Training utilities shared by the classifiers: bounded deterministic sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

HASH_BUCKETS = 1 << 40


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so a retried task produces the same result."""
    return pmod(xxhash64(*columns), lit(HASH_BUCKETS)) / HASH_BUCKETS


def bounded_sample(rows: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the lowest hash of ``key_cols``."""
    # Prefilter, because a limit alone would send max_rows rows from every partition to a single task.
    candidates = rows.where(
        hash_fraction(*key_cols) < (2 * max_rows + 100) / max(rows.count(), 1)
    )
    return candidates.orderBy(hash_fraction(*key_cols), *key_cols).limit(max_rows)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates its parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        """Apply one gradient update to each parameter array, with learning rate ``rate``."""
        self._steps += 1
        step_size = rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, exp_avg, exp_avg_sq in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-10)
