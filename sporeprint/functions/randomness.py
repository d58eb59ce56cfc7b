"""Deterministic pseudo-random values derived from a seed and the row's key columns.

Unlike ``rand()``, results do not depend on partitioning, row order or task retries.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64

# The two multipliers of the SplitMix64 finaliser.
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def draw(salt: str, seed: int, *key_columns: str) -> Column:
    """Return a uniform 64-bit integer per key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def random_int_below(bound: int, salt: str, seed: int, *key_columns: str) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``."""
    return pmod(draw(salt, seed, *key_columns), lit(bound)).cast("int")


def random_bool(salt: str, seed: int, *key_columns: str) -> Column:
    """Return true with probability 0.5."""
    return draw(salt, seed, *key_columns) < 0


def shuffled(index_column: str, count: int, salt: str, seed: int) -> Column:
    """Map ``index_column`` through a random permutation of ``range(count)``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), so each row is computed independently: every round
    pairs each index with a partner, and a hash bit shared by the pair decides whether they swap.
    """
    rng = random.Random(f"{salt}:{seed}")
    round_keys = ", ".join(
        f"{rng.getrandbits(62)}L" for _ in range(2 * count.bit_length() + 8)
    )
    partner_sql = f"pmod(key - number, {count}L)"
    swap_sql = f"(number, key) -> if(xxhash64(key, greatest(number, {partner_sql})) < 0, {partner_sql}, number)"
    return expr(f"aggregate(array({round_keys}), bigint(`{index_column}`), {swap_sql})")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection with full avalanche, for random draws inside tasks."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)
