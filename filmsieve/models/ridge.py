"""Ridge regression on any number of binary features, with the coefficients stored in a DataFrame.

The normal equations are solved by preconditioned conjugate gradients, using the variant that needs
one pass per iteration (Chronopoulos and Gear, "s-step iterative methods for symmetric linear
systems", 1989). Only three sums per iteration are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from filmsieve.operators.skew import size_aware_join, repeated_join
from filmsieve.workspace import IterationCheckpoint, materialize

_VECTOR_COLUMNS = ("effect", "residual", "direction", "response")
_OWNER_VECTOR_COLUMNS = tuple(f"owner_{name}" for name in _VECTOR_COLUMNS)
_STATE_COLUMNS = ("rows", *_VECTOR_COLUMNS, *_OWNER_VECTOR_COLUMNS)


def fit_effects(
    observations: DataFrame,
    penalty: float,
    max_error: float = 0.0,
    reduction: float = 1e-13,
) -> DataFrame:
    """Return each ``feature``'s observation count (``rows``) and fitted coefficient (``effect``).

    Each observation has an array of distinct ``features`` and a ``target``, modelled as the sum of
    their effects. The effects minimise the squared error plus ``penalty`` times their squared L2
    norm. The solver stops once every effect is within ``max_error`` of the exact solution, or the
    residual has shrunk by the factor ``reduction``.
    """
    solution = _solve(_cell_entries(observations), penalty, max_error, reduction)
    return solution.select("feature", "rows", "effect")


def fit_owner_effects(
    observations: DataFrame,
    penalty: float,
    max_error: float = 0.0,
    reduction: float = 1e-13,
) -> DataFrame:
    """Return each ``owner``'s ``rows`` and ``effect``, as if it were a feature in ``fit_effects``.

    Each observation has one ``owner``, and its ``features`` must be non-empty strings. Owner
    cardinality may approach the number of observations, but no iteration stores or shuffles a row
    per owner. An owner's solver state is a weighted sum of its target total and feature counts, and
    the weights are shared by all owners, so only the weights are stored.
    """
    # Store the target total alongside the feature counts, under the empty feature name.
    feature = F.explode(F.array_append("features", "")).alias("feature")
    value = F.sum(F.when(F.col("feature") == "", F.col("target")).otherwise(1.0)).alias(
        "value"
    )
    owners = materialize(
        observations.select("owner", "target", feature)
        .groupBy("owner", "feature")
        .agg(value, F.count("*").alias("rows"))
        .groupBy("owner")
        .agg(
            F.max("rows").alias("rows"),
            F.collect_list(F.struct("feature", "value")).alias("has"),
        )
        .withColumn("cell", -1 - F.monotonically_increasing_id()),
        "owners",
    )
    weight = (1 / (F.col("rows") + penalty)).alias("owner_weight")
    owner_entries = owners.select("cell", weight, F.inline("has"))
    entries = _cell_entries(observations).unionByName(
        owner_entries, allowMissingColumns=True
    )
    solution = _solve(entries, penalty, max_error, reduction).select(
        "feature", "owner_effect"
    )
    owner_features = owners.select("owner", "rows", F.inline("has"))
    return (
        size_aware_join(owner_features, solution, ["feature"], spread_by="owner")
        .groupBy("owner", "rows")
        .agg(F.sum(weight * F.col("value") * F.col("owner_effect")).alias("effect"))
    )


def _cell_entries(observations: DataFrame) -> DataFrame:
    """Group observations into one ``cell`` per feature set, then explode it by ``feature``."""
    cells = observations.groupBy(F.sort_array("features").alias("features")).agg(
        F.count("*").alias("weight"), F.sum("target").alias("total")
    )
    indexed = cells.withColumn("cell", F.monotonically_increasing_id())
    entries = materialize(
        indexed.select(
            "cell", "weight", "total", F.explode("features").alias("feature")
        ),
        "cells",
    )
    return entries.withColumns(
        {"value": F.lit(1.0), "owner_weight": F.lit(None).cast("double")}
    )


def _solve(
    entries: DataFrame, penalty: float, max_error: float, reduction: float
) -> DataFrame:
    """Run conjugate gradients to convergence and return the final state per ``feature``.

    Owner cells have an ``owner_weight`` and a null ``weight``.
    """
    if penalty <= 0 or reduction <= 0:
        raise ValueError("the penalty and the reduction must lie above 0")
    checkpoints = IterationCheckpoint("effects")
    is_total = F.col("rows") == 0
    initial_aggs = F.zeroifnull(F.sum("weight")).alias("rows"), F.sum("total").alias(
        "residual"
    )
    initial = dict.fromkeys(_VECTOR_COLUMNS + _OWNER_VECTOR_COLUMNS, F.lit(0.0)) | {
        "residual": F.when(is_total, 0.0).otherwise(F.col("residual")),
        "owner_residual": is_total.cast("double"),
    }
    state = checkpoints.advance(
        entries.groupBy("feature").agg(*initial_aggs).withColumns(initial)
    )

    residual = F.col("residual")
    owner_residual = F.col("owner_residual")
    z = residual / (F.col("rows") + penalty)  # Jacobi-preconditioned residual
    z_cols = "feature", z.alias("guess"), "owner_residual"
    is_owner = F.isnotnull("owner_weight")
    dot_term = F.col("value") * F.when(is_owner, owner_residual).otherwise(
        F.col("guess")
    )
    cell_product = F.col("value") * F.sum(dot_term).over(Window.partitionBy("cell"))
    matvec_terms = {
        "from_cells": F.col("weight") * F.col("load"),
        "from_owners": F.col("owner_weight") * F.col("load"),
        "unweighted": F.when(is_owner, F.col("load")),
    }
    from_owners = F.zeroifnull("from_owners")
    owner_matvec = owner_residual + z
    matvec = F.when(is_total, 0.0).otherwise(
        F.col("from_cells") + from_owners + penalty * z
    )
    state_aggs = [F.sum(name).alias(name) for name in (*_STATE_COLUMNS, *matvec_terms)]
    dot_products = {
        "energy": residual * z + owner_residual * from_owners,
        "curvature": matvec * z + owner_matvec * from_owners,
        "squares": residual**2 + owner_residual * F.zeroifnull("unweighted"),
    }
    initial_gamma = prev_gamma = alpha = None
    with repeated_join(
        entries.drop("total"), state.select(*z_cols), "feature", "cell"
    ) as join_entries:
        while True:
            joined = join_entries(state.select(*z_cols)).withColumn(
                "load", cell_product
            )
            partials = joined.withColumns(matvec_terms).select("feature", *matvec_terms)
            state = state.select("feature", *_STATE_COLUMNS).unionByName(
                partials, allowMissingColumns=True
            )
            metrics, totals = Observation(), [
                F.sum(term).alias(name) for name, term in dot_products.items()
            ]
            per_feature = state.groupBy("feature").agg(*state_aggs)
            state = checkpoints.advance(per_feature.observe(metrics, *totals))
            gamma, delta, squared_norm = (
                metrics.get[name] or 0.0 for name in dot_products
            )
            initial_gamma = initial_gamma or gamma
            # Every eigenvalue of the system is at least the penalty, which bounds the error.
            if (
                squared_norm <= (penalty * max_error) ** 2
                or gamma <= reduction**2 * initial_gamma
            ):
                return state
            beta = gamma / prev_gamma if prev_gamma else 0.0
            alpha = gamma / (delta - (beta * gamma / alpha if alpha else 0.0))
            updates = _update_vectors(_VECTOR_COLUMNS, z, matvec, beta, alpha)
            updates |= _update_vectors(
                _OWNER_VECTOR_COLUMNS, owner_residual, owner_matvec, beta, alpha
            )
            state, prev_gamma = state.withColumns(updates), gamma


def _update_vectors(
    vector_columns: tuple[str, ...],
    z: Column,
    matvec: Column,
    beta: float,
    alpha: float,
) -> dict[str, Column]:
    """Return expressions for ``vector_columns`` after one conjugate gradient iteration.

    ``z`` is the preconditioned residual and ``matvec`` is its product with the system matrix.
    ``beta`` weights the previous search direction and ``alpha`` is the step size.
    """
    effect, residual, direction, direction_matvec = map(F.col, vector_columns)
    direction = z + beta * direction
    direction_matvec = matvec + beta * direction_matvec
    updated = (
        effect + alpha * direction,
        residual - alpha * direction_matvec,
        direction,
        direction_matvec,
    )
    return dict(zip(vector_columns, updated, strict=True))
