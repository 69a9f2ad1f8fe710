"""A logistic model that stores its effects in DataFrames to support high-cardinality factors.

The fit uses block coordinate descent: each factor in turn takes a Newton step, which is a simple aggregation.
Each factor's effects are shrunk towards zero by an empirical Bayes prior (MacKay, 1992), so uninformative
factors are regularised heavily and informative ones only lightly.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from math import inf, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lit,
    sqrt,
    xxhash64,
)

from blotter.frames import is_broadcastable
from blotter.functions.aggregates import total
from blotter.models.logistic import MAX_STEP, clamp, probability
from blotter.operators.skew import join_saved
from blotter.sources.scratch import MaterializedFrame, save

# The fit has converged once a pass over all factors changes the mean log loss by less than this.
TOLERANCE = 5e-4

_INTERCEPT = "_intercept"

# Candidate precisions (inverse variances) for each factor's prior.
_PRECISIONS = [2 ** (step / 2) for step in range(-6, 21)]

Effects = Mapping[str, MaterializedFrame]


def fit_effects(cells: DataFrame, factors: Sequence[str]) -> Effects:
    """Fit effects to the ``records`` and ``serious`` counts of each combination of factor values.

    Null is treated as its own category. Updated effects are joined lazily. The cells are checkpointed only
    between passes, and after a factor too large to broadcast so that its shuffle join runs only once.
    """
    effects: dict[str, MaterializedFrame] = {}
    factors, previous_loss = (_INTERCEPT, *factors), inf
    columns = [
        "records",
        "serious",
        "_row",
        *(f"{factor}_{suffix}" for factor in factors for suffix in ("value", "effect")),
    ]
    checkpoint = save(_init_effects(cells, factors)[columns])
    pending = []
    predicted_prob = probability(_sum_over_factors(factors, "effect"))
    while True:
        for factor in factors:
            if len(pending) == len(factors) or (
                pending and not is_broadcastable(effects[pending[-1]].rows)
            ):
                checkpoint = save(
                    _with_updated_effects(checkpoint.rows, pending, effects)[columns],
                    replacing=checkpoint,
                )
                pending = []
            scored = _with_updated_effects(
                checkpoint.rows, pending, effects
            ).withColumn("p", predicted_prob)
            effects[factor] = _update_factor_effects(
                scored, factor, effects.get(factor)
            )
            pending.append(factor)
        metrics = effects[factors[-1]].measures
        if abs(previous_loss - metrics["loss"]) <= TOLERANCE * metrics["records"]:
            checkpoint.discard()
            return effects
        previous_loss = metrics["loss"]


def with_log_odds(df: DataFrame, effects: Effects) -> DataFrame:
    """Add a ``log_odds`` column, shrunk towards 0 according to the variance of each row's effects.

    Values not seen in training contribute zero effect and zero variance.
    """
    scored = _init_effects(df, effects)
    for factor, factor_effects in effects.items():
        scored = _join_factor_effects(scored, factor, factor_effects)
    uncertainty_scale = sqrt(1 + pi / 8 * _sum_over_factors(effects, "variance"))
    return scored.select(
        *df.columns,
        (_sum_over_factors(effects, "effect") / uncertainty_scale).alias("log_odds"),
    )


def _init_effects(df: DataFrame, factors: Collection[str]) -> DataFrame:
    """Add a join key and a zero effect for each factor. Values are hashed to make the join null-safe."""
    df = df.withColumns({"_row": xxhash64(*df.columns), _INTERCEPT: lit(0)})
    join_keys = {
        f"{factor}_value": xxhash64(isnull(factor), factor) for factor in factors
    }
    return df.withColumns(
        {**join_keys, **{f"{factor}_effect": lit(0.0) for factor in factors}}
    )


def _with_updated_effects(
    cells: DataFrame, factors: Sequence[str], effects: Effects
) -> DataFrame:
    """Join the latest effects. Only the last factor can need a shuffle, so join it first, while rows are narrow."""
    for factor in reversed(factors):
        cells = _join_factor_effects(cells, factor, effects[factor])
    return cells


def _join_factor_effects(
    df: DataFrame, factor: str, effects: MaterializedFrame
) -> DataFrame:
    join_key = f"{factor}_value"
    effect_cols = ("effect", "variance")
    joined = join_saved(
        df, effects.rows.select(join_key, *effect_cols), [join_key], "_row", "left"
    )
    return joined.withColumns(
        {f"{factor}_{name}": coalesce(name, lit(0.0)) for name in effect_cols}
    ).drop(*effect_cols)


def _sum_over_factors(factors: Collection[str], suffix: str) -> Column:
    return expr(" + ".join(f"{factor}_{suffix}" for factor in factors))


def _update_factor_effects(
    cells: DataFrame, factor: str, previous: MaterializedFrame | None
) -> MaterializedFrame:
    """Take one Newton step for a factor, using the prior that maximises its marginal likelihood."""
    stats = cells.groupBy(f"{factor}_value").agg(
        first(f"{factor}_effect").alias("effect"),
        expr("sum(records) AS records"),
        expr("sum(serious - records * p) AS excess"),
        expr("sum(records * p * (1 - p)) AS information"),
        expr("-sum(serious * ln(p) + (records - serious) * ln(1 - p)) AS loss"),
    )
    log_evidence = "pow(information * effect + excess, 2) / (information + {0}) - log1p(information / {0})"
    evidence = array(
        *(
            total(expr(log_evidence.format(f"{precision}D")))
            for precision in _PRECISIONS
        )
    )
    saved = save(
        stats,
        replacing=previous,
        loss=total("loss"),
        records=total("records"),
        evidence=evidence,
    )
    _, precision = max(zip(saved.measures["evidence"], _PRECISIONS))
    variance = 1 / (col("information") + precision)
    step = clamp((col("excess") - precision * col("effect")) * variance, MAX_STEP)
    return replace(
        saved,
        rows=saved.rows.withColumns(
            {"effect": col("effect") + step, "variance": variance}
        ),
    )
