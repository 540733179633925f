"""Row content hashes, used as compact keys and deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*cols: Column | str) -> Column:
    """Return a 64-bit hash of ``cols``. Spark's hashes skip nulls, so null flags are hashed too."""
    return F.xxhash64(*cols, *map(F.isnull, cols))


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit value per key; different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def seeded_randint(bound: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed integer from 0 to ``bound - 1``."""
    return F.pmod(seeded_hash(seed, salt, *key_cols), F.lit(bound)).cast("int")
