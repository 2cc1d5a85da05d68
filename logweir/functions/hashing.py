"""Hash functions and deterministic random value generators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(number: Column) -> Column:
    """Return a stable hash of an integer in the range 0..4294967295."""
    return F.xxhash64(number.cast("bigint")).bitwiseAND(0xFFFFFFFF)


def random_int(row_id: Column, seed: int, salt: str, upper_bound: int) -> Column:
    """Generate a uniform random integer in [0, `upper_bound`), independent for each `salt`.

    Unlike `rand`, the value depends on the row rather than the partitioning, so task retries and
    reruns on another cluster produce the same values.
    """
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), row_id), F.lit(upper_bound))


def random_normal(
    row_id: Column, seed: int, salt: str, mean: float, stddev: float
) -> Column:
    """Sample a normal distribution by applying the Box-Muller transform to two uniform samples."""
    u1, u2 = (
        (random_int(row_id, seed, f"{salt}:{n}", 2**52) + 0.5) / 2**52 for n in (1, 2)
    )
    return mean + stddev * F.sqrt(-2 * F.ln(u1)) * F.cos(2 * F.pi() * u2)


def random_string(row_id: Column, seed: int, salt: str, length: int) -> Column:
    """Generate a string of ASCII letters and digits, each sampled uniformly and independently."""
    alphabet = string.ascii_letters + string.digits
    positions = (
        random_int(row_id, seed, f"{salt}:{i}", len(alphabet)) + 1
        for i in range(length)
    )
    return F.concat(
        *(F.substring(F.lit(alphabet), pos.cast("int"), 1) for pos in positions)
    )
