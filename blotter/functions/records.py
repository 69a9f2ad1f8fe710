"""Predicates and comparisons on stored records."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when

from blotter.schemas import MISSING


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def known(*id_columns: str) -> Column:
    """Check that none of the ID columns equals the ``MISSING`` sentinel."""
    return all_of(col(name) != MISSING for name in id_columns)


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~left[name].eqNullSafe(right[name]), name) for name in fields)
    )
