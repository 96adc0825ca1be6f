"""Reproducible pseudo-random draws as column expressions.

A draw is a hash of (seed, salt, key columns), so it depends only on the row and
the parameters, never on partitioning, task retries or row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A double in [0, 1), uniform over rows with distinct keys."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 53))


def randint(seed: int, salt: str, low: int, high: int, *keys: Column) -> Column:
    """An integer uniform in [low, high] inclusive."""
    return (F.floor(uniform(seed, salt, *keys) * (high - low + 1)) + low).cast("int")


def choice(seed: int, salt: str, values: list, *keys: Column) -> Column:
    """One of ``values`` (a short literal list), uniformly."""
    i = randint(seed, salt, 1, len(values), *keys)
    return F.element_at(F.array(*[F.lit(v) for v in values]), i)
