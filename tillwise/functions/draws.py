"""Deterministic pseudorandom values derived from a hash of each row's key.

Unlike ``rand()``, they give a row the same value under any partitioning and after a task retry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

_FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Per-row random generator based on ``keys``. Samples with different names are independent."""

    seed: int
    keys: tuple[str, ...]

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between ``low`` and ``high``, both exclusive."""
        hashed = xxhash64(lit(self.seed), lit(name), *self.keys)
        fraction = (
            shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return low + fraction * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` (inclusive) to ``high`` (exclusive)."""
        return floor(self.uniform(name, 0, high - low)) + low

    def one_of(self, name: str, options: Sequence) -> Column:
        """Sample one of ``options`` with equal probability."""
        return lit(list(options))[self.integer(name, 0, len(options))]

    def choice(self, name: str, weights: Mapping) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        cum_weights = list(accumulate(weights.values()))
        sample = self.uniform(name, 0, cum_weights[-1])
        index = sum(
            ((sample >= bound).cast("int") for bound in cum_weights[:-1]), lit(0)
        )
        return lit(list(weights))[index]
