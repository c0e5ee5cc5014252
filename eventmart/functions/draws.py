"""Deterministic, hash-based pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def deterministic_uniform(
    key: Column | str, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Hash ``key`` to a uniform value in [0, 1) that is stable across repartitioning and task retries.

    Different salts give independent values, so sampled rows are still distributed evenly
    across splits and folds.
    """
    top_53_bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11)
    return top_53_bits / float(1 << 53)
