"""Deterministic pseudorandom numbers.

Values are hashes of the row key, so they are stable across repartitioning and task retries.
Each ``salt`` produces an independent random stream.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def random_bits(n_bits: int, seed: int, salt: str, *key_columns: str) -> Column:
    """Return a pseudorandom integer in ``[0, 2 ** n_bits)``."""
    digest = f"xxhash64({int(seed)}L, '{salt}', {', '.join(key_columns)})"
    return expr(f"shiftrightunsigned({digest}, {64 - n_bits})")


def uniform(seed: int, salt: str, *key_columns: str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_bits(53, seed, salt, *key_columns) / float(2**53)
