"""Shared training utilities: bounded sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

_SAMPLING_HASH_RANGE = 2**53


def draw(*keys: Column | str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by the keys and the seed."""
    return (
        pmod(xxhash64(lit(seed), *keys), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )


def bounded_sample(df: DataFrame, key_col: str, max_keys: int, seed: int) -> DataFrame:
    """Sample up to `max_keys` keys, independently of partitioning, and return one row per key."""
    hash_value = draw(key_col, seed=seed)
    num_keys = df.agg(approx_count_distinct(key_col)).first()[0]
    # Prefilter so that only hash values with a chance of being among the lowest are sorted.
    candidates = df.select(hash_value.alias("draw")).filter(
        col("draw") * num_keys < 2 * max_keys + 32
    )
    (cutoff,) = (
        candidates.distinct().orderBy("draw").limit(max_keys).agg(F.max("draw")).first()
    )
    return df.filter(hash_value <= lit(cutoff)).dropDuplicates([key_col])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
            )
