"""Deterministic pseudorandom values derived from a seed and a row id.

Unlike `rand()`, they are independent of partitioning and stable across task retries.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    floor,
    from_json,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


class KeyedRandom:
    """Pseudorandom generator keyed on the `key` column. Differently named draws are independent."""

    def __init__(self, seed: int, key: str):
        self._seed = seed
        self._key = key

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        row_hash = xxhash64(lit(f"{self._seed}:{self._key}:{name}"), self._key)
        return shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
            1 << _MANTISSA_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return an integer between `low` and `high`, inclusive."""
        return (floor(self.uniform(name) * (high - low + 1)) + low).cast("int")

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Sample one of the options uniformly."""
        options_array = from_json(lit(json.dumps(options)), "array<string>")
        return element_at(options_array, self.integer(name, 1, len(options)))

    def weighted(
        self, name: str, options: Sequence[str], weights: Sequence[float]
    ) -> Column:
        """Sample one of the options with probability proportional to its weight."""
        sample = self.uniform(name) * sum(weights)
        bounds = zip(options, accumulate(weights), strict=True)
        return coalesce(*(when(sample < bound, option) for option, bound in bounds))


def map_values(column: str, mapping: Mapping[str, Column]) -> Column:
    """Look up the column's value in `mapping`, returning null for unmapped values."""
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items())
    )
