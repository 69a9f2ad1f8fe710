"""Ridge logistic regression on categorical factors, fitted to aggregated counts rather than individual records.

A *cell* is one combination of factor values with its ``records`` and ``serious`` counts. Each Newton step is
solved by conjugate gradients, with Spark computing Hessian-vector products over the cells. The full Hessian
is never materialized, so factors of any cardinality can be fitted to full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
)
from pyspark.sql.types import IntegerType

from blotter.frames import broadcast_if_small, create_literal_df, numeric_array_literal
from blotter.schemas import TEXT, struct_of
from blotter.sources.scratch import save

# Number of most frequent terms in the preconditioner's dense Hessian block. Affects speed, not the solution.
PRECONDITIONED_TERMS = 64

MAX_STEP = 2.0

_MAX_ITERATIONS = 100
_MAX_LOG_ODDS = 30.0
_CG_TOLERANCE = 1e-4


class Term(NamedTuple):
    """A factor value, as a string, and its record count."""

    factor: str
    value: str
    records: int


def probability(log_odds: Column) -> Column:
    """Apply the logistic function, clamping the input so that the result is strictly between 0 and 1."""
    return 1 / (1 + exp(-clamp(log_odds, _MAX_LOG_ODDS)))


def clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def list_terms(cells: DataFrame, factors: Sequence[str]) -> list[Term]:
    """Return all non-null factor values by descending frequency, breaking ties by ascending value."""
    as_strings = cells.select(
        "records", *(col(factor).cast("string") for factor in factors)
    )
    grouped = (
        as_strings.unpivot("records", None, "factor", "value")
        .dropna()
        .groupBy("factor", "value")
    )
    counts = grouped.agg(F.sum("records").alias("records")).orderBy(
        desc("records"), "value", "factor"
    )
    return [Term(*row) for row in counts.collect()]


def fit_logistic(
    cells: DataFrame, terms: Sequence[Term], ridge: float, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit an intercept and term coefficients, minimising log loss plus ``ridge / 2`` times the squared coefficients.

    Both outcomes must occur. Values not listed in ``terms`` have no effect.
    """
    indexed, index_cols = _index_terms(cells, terms)
    penalties = np.array([0.0] + [ridge] * len(terms))
    coefficients = np.zeros(len(terms) + 1)
    base_log_odds = log(F.sum("serious") / F.sum(expr("records - serious")))
    with save(
        indexed.select("records", "serious", *index_cols), base_odds=base_log_odds
    ) as design:
        coefficients[0] = design.measures["base_odds"]
        for _ in range(_MAX_ITERATIONS):
            step = _newton_step(design.rows, index_cols, coefficients, penalties)
            step_norm = np.abs(step).max()
            coefficients -= step * MAX_STEP / max(step_norm, MAX_STEP)
            if step_norm < tolerance:
                return coefficients
    raise ArithmeticError(f"The fit did not settle in {_MAX_ITERATIONS} iterations")


def _index_terms(df: DataFrame, terms: Sequence[Term]) -> tuple[DataFrame, list[str]]:
    """Add a coefficient index column for the intercept and for each factor."""
    df = df.withColumn("_intercept", lit(0))
    index_cols = ["_intercept"]
    for factor in sorted({term.factor for term in terms}):
        index_cols.append(f"_{factor}")
        indexes = [
            (term.value, index)
            for index, term in enumerate(terms, start=1)
            if term.factor == factor
        ]
        lookup = create_literal_df(
            df.sparkSession,
            indexes,
            struct_of(_value=TEXT, **{index_cols[-1]: IntegerType()}),
        )
        df = df.join(
            broadcast_if_small(lookup), expr(f"string({factor}) = _value"), "left"
        ).drop("_value")
    return df, index_cols


def _newton_step(
    design: DataFrame,
    index_cols: Sequence[str],
    coefficients: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    cells = design.withColumn(
        "p", probability(_linear_predictor(coefficients, index_cols))
    )
    cells = cells.selectExpr(
        *index_cols, "records * p - serious AS slope", "records * p * (1 - p) AS bend"
    )
    index_pairs = ", ".join(
        f"struct({i} AS i, {j} AS j)"
        for i, j in combinations_with_replacement(index_cols, 2)
    )
    block_size = min(len(coefficients), PRECONDITIONED_TERMS)
    entries = cells.selectExpr(f"inline(array({index_pairs}))", "slope", "bend").filter(
        f"i = j OR i < {block_size} AND j < {block_size}"
    )
    gradient = penalties * coefficients
    diagonal = penalties.copy()
    block = np.zeros((block_size, block_size))
    for i, j, slope, curvature in (
        entries.groupBy("i", "j").sum("slope", "bend").collect()
    ):
        if i == j:
            gradient[i] += slope
            diagonal[i] += curvature
        else:
            block[i, j] = block[j, i] = curvature
    block_inverse = np.linalg.pinv(
        block + np.diag(diagonal[:block_size]), hermitian=True
    )

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        contributions = cells.select(
            explode(array(*index_cols)).alias("i"),
            (col("bend") * _linear_predictor(vector, index_cols)),
        )
        product = penalties * vector
        for i, value in (
            contributions.toDF("i", "value")
            .dropna()
            .groupBy("i")
            .sum("value")
            .collect()
        ):
            product[i] += value
        return product

    return _solve_conjugate_gradient(
        hessian_vector_product,
        lambda v: np.concatenate(
            [block_inverse @ v[:block_size], v[block_size:] / diagonal[block_size:]]
        ),
        gradient,
    )


def _solve_conjugate_gradient(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system with the preconditioned conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    error = initial_error = residual @ direction
    while error > _CG_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        correction = precondition(residual)
        direction = correction + (residual @ correction) / error * direction
        error = residual @ correction
    return solution


def _linear_predictor(coefficients: np.ndarray, index_cols: Sequence[str]) -> Column:
    values = numeric_array_literal(coefficients.tolist())
    return sum(coalesce(get(values, index_col), lit(0.0)) for index_col in index_cols)
