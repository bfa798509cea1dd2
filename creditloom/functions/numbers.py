"""Numeric helpers and deterministic pseudo-random numbers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def nulls_as_zero(vector: Column | str) -> Column:
    """Replace nulls with 0 in an array of doubles, for consumers that cannot handle nulls."""
    return F.transform(vector, lambda value: F.coalesce(value, F.lit(0.0)))


def round_to(number: Column, decimals: int) -> Column:
    """Round in floating point to avoid the BigDecimal that `round` allocates for every value."""
    scale = 10.0**decimals
    return F.rint(number * scale) / scale + 0.0


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single literal. `lit` would make one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def one_two_five_floor(amount: Column) -> Column:
    """Floor a finite `amount` to 1, 2, 5, 10, 20, 50, ...; return 0 for [0, 1), -1 if negative."""
    series = (float(f"{digit}e{power}") for power in range(309) for digit in (1, 2, 5))
    edges = constant_array(series, "double")
    # The series is almost evenly spaced on a log scale, so the floor is either the nearest edge or
    # the previous one.
    nearest_idx = F.rint(F.log10(amount) * 3).cast("int")
    return (
        F.when(amount < 0, -1.0)
        .when(amount < 1, 0.0)
        .otherwise(edges[nearest_idx - flag(edges[nearest_idx] > amount)])
    )


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash determined only by the seed, salt and key columns.

    Unlike `rand`, this is stable across repartitioning and task retries. Different salts give
    independent values for the same row.
    """
    return F.xxhash64(F.xxhash64(*key_cols), F.lit(f"{seed}:{salt}"))


def seeded_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1), derived from `seeded_hash`."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) / float(2**53)
