"""Shared aggregate expressions. All support partial aggregation before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, isnull, lit, struct, when, xxhash64


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def max_by_weight(value: Column, weight: Column) -> Column:
    """Return the non-null value with the highest weight, breaking ties by the smallest value."""
    return F.min(
        when(value.isNotNull(), struct((-weight).alias("rank"), value.alias("value")))
    )["value"]


def set_fingerprint(
    *columns: str, condition: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Compute an order-independent 128-bit digest of a group's distinct members.

    Fingerprints allow sets to be compared for equality without collecting them. Rows that do not match
    ``condition`` are excluded. Hashing skips nulls, so each column's null flag is hashed as well.
    """
    hash_inputs = [part for name in columns for part in (isnull(name), name)]
    is_member = lit(True) if condition is None else condition
    halves = {
        half: bit_xor(when(is_member, xxhash64(lit(half), *hash_inputs)))
        for half in ("high", "low")
    }
    return struct(
        *(
            (bits.over(over) if over else bits).alias(half)
            for half, bits in halves.items()
        )
    )
