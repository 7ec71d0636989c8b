"""Column expressions that generate a pseudorandom integer for a run and select a branch by parity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ODD, EVEN = "odd", "even"


def deterministic_randint(
    key_col: str, seed: int, low: int = 1, high: int = 100
) -> Column:
    """Return a uniformly distributed integer from `low` to `high` inclusive.

    Hashes the key instead of using `rand`, so a row's value is stable across repartitioning and task retries.
    """
    return (
        F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key_col), F.lit(high - low + 1))
        + low
    ).cast("int")


def is_odd(number_col: str) -> Column:
    """Return true for odd numbers, including negative ones, and null for null input."""
    return F.pmod(number_col, F.lit(2)) == 1


def parity_branch(number_col: str) -> Column:
    """Return the branch name, `odd` or `even`. Nulls fall through to `even`."""
    return F.when(is_odd(number_col), ODD).otherwise(EVEN)
