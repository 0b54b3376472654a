"""Deterministic sampling by key hash, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.settings import SEED


def is_held_out(*keys: str, fraction: float = 0.2, seed: int = SEED) -> Column:
    """Return true for a pseudorandom ``fraction`` of keys, stable across runs and task retries."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
    return uniform < fraction
