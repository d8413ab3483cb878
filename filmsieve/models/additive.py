"""Additive model that estimates a numeric target as a tag baseline plus a director effect.

Tag effects are fitted by ridge regression, and director effects are damped means of its residuals.
Both are stored as tables and joined to the films, rather than held in a model object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.lists import (
    distinct_countries,
    distinct_directors,
    distinct_genres,
)
from filmsieve.models.holdout import is_training
from filmsieve.models.ridge import fit_effects
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.skew import size_aware_join
from filmsieve.workspace import materialize

# Shrinks each tag's effect as if the tag had this many additional films at the global mean.
_RIDGE_PENALTY = 5.0
_RESIDUAL_REDUCTION = 0.02


def content_tags() -> Column:
    """Return a film's genres and countries as one array."""
    return F.concat(distinct_genres(), distinct_countries())


def estimate_target(
    films: DataFrame,
    target: str,
    tags: Column,
    keep: list[str],
    damping: float,
    default: float,
) -> DataFrame:
    """Return the ``keep`` columns, which must identify a film, and an ``estimate`` of ``target``.

    The model is fitted on training films only. Director effects are leave-one-out to avoid target
    leakage, so training films are scored like unseen ones. Each director's effect is shrunk as if
    they had ``damping`` additional films with zero residual. If there are no training films, every
    estimate is ``default``.
    """
    inputs = materialize(
        films.select(
            *keep,
            F.when(is_training(), F.col(target)).cast("double").alias("label"),
            F.sort_array(F.array_distinct(tags)).alias("tags"),
            distinct_directors().alias("crew"),
        ),
        "model-inputs",
    )
    credits = _with_baseline(inputs, keep, default).select(
        *keep,
        "usual",
        (F.col("label") - F.col("usual")).alias("residual"),
        F.explode_outer("crew").alias("director"),
    )
    director_stats = materialize(
        credits.dropna(subset=["director", "residual"])
        .groupBy("director")
        .agg(F.sum("residual").alias("residuals"), F.count("*").alias("films")),
        "careers",
    )
    other_residual_sum = F.col("residuals") - F.coalesce("residual", F.lit(0.0))
    other_film_count = F.col("films") - F.isnotnull("residual").cast("int")
    effect = F.when(
        other_film_count > 0, other_residual_sum / (other_film_count + damping)
    )
    return (
        size_aware_join(
            credits, director_stats, ["director"], spread_by=F.struct(*keep), how="left"
        )
        .groupBy(*keep)
        .agg((F.max("usual") + F.coalesce(F.avg(effect), F.lit(0.0))).alias("estimate"))
    )


def _with_baseline(inputs: DataFrame, keep: list[str], default: float) -> DataFrame:
    """Add the baseline prediction ``usual`` by regressing non-null ``label`` values on ``tags``."""
    training = inputs.filter(F.isnotnull("label"))
    mean = training.agg(F.coalesce(F.avg("label"), F.lit(default))).first()[0]
    observations = training.select("tags", F.col("label") - mean).toDF(
        "features", "target"
    )
    effects = fit_effects(observations, _RIDGE_PENALTY, reduction=_RESIDUAL_REDUCTION)
    tag_sets = explode_non_null(inputs.select("tags").distinct(), "tags", "feature")
    tag_effects = materialize(
        size_aware_join(tag_sets, effects, ["feature"], spread_by="tags")
        .groupBy("tags")
        .agg(F.sum("effect").alias("surplus")),
        "tag-effects",
    )
    joined = size_aware_join(
        inputs, tag_effects, ["tags"], spread_by=F.struct(*keep), how="left"
    )
    return joined.withColumn("usual", mean + F.coalesce("surplus", F.lit(0.0)))
