"""Deterministic random sampling based on a seed and a row key.

`rand` depends on partitioning and row order. Hashing does not, so these draws are reproducible across
runs, cluster sizes and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


class KeyedRandom:
    """Hash-based random number generator for a row key. Draws with different names are independent."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def order(self, name: str) -> Column:
        """Return a sort key that orders rows uniformly at random."""
        return F.xxhash64(F.xxhash64(F.lit(f"{self._seed}:{name}")), *self._key)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between `low` and `high` by scaling a draw from the open interval (0, 1)."""
        unit_sample = (
            F.shiftrightunsigned(self.order(name), 64 - _MANTISSA_BITS) + 0.5
        ) / 2.0**_MANTISSA_BITS
        return low + unit_sample * (high - low)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(name) < probability

    def index(self, name: str, size: Column | int) -> Column:
        """Sample an integer from 0 to `size` - 1, inclusive."""
        return F.pmod(self.order(name), F.lit(size))

    def choice(self, name: str, options: Sequence) -> Column:
        """Sample one of `options` uniformly."""
        return F.get(F.lit(list(options)), self.index(name, len(options)).cast("int"))

    def symmetric_beta(self, name: str, alpha: float) -> Column:
        """Sample from Beta(alpha, alpha) without rejection sampling.

        Bailey's polar formula gives a Student's t variate with 2 * alpha degrees of freedom, which
        maps exactly onto the symmetric beta distribution (Devroye, 1996).
        """
        radius = F.sqrt(F.pow(self.uniform(f"{name} radius"), -1 / alpha) - 1)
        scaled_t = radius * F.cos(self.uniform(f"{name} angle", 0.0, 2 * math.pi))
        return (1 + F.sin(F.atan(scaled_t))) / 2
