"""Director scores adjusted for year and genre effects using a three-way ridge regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.models.ridge import fit_owner_effects
from filmsieve.reports.directors import director_credits
from filmsieve.workspace import materialize

_YEAR, _GENRE = "yg"


def director_adjusted_scores(
    valid_movies: DataFrame, penalty: float = 5.0, max_error: float = 1e-3
) -> DataFrame:
    """Return each director's film count and ``adjusted_score`` (global mean plus director effect).

    A score is modelled with one effect each for director, year and first genre. The effects
    minimise squared error with an L2 ``penalty``, which shrinks directors with few films toward the
    mean. Every adjusted score is guaranteed to be within ``max_error`` of the exact solution.
    """
    features = F.array(
        _feature(_YEAR, F.col("year").cast("string")),
        _feature(_GENRE, F.get("genres_array", 0)),
    )
    credits = director_credits(valid_movies).select(
        F.col("director").alias("owner"), features.alias("features"), "rating_score"
    )
    materialized = materialize(credits, "credits")
    mean = materialized.agg(F.avg("rating_score")).first()[0] or 0.0
    centred = materialized.withColumn("target", F.col("rating_score") - mean)
    return fit_owner_effects(centred, penalty, max_error).select(
        F.col("owner").alias("director"),
        F.col("rows").alias("movie_count"),
        (mean + F.col("effect")).alias("adjusted_score"),
    )


def _feature(prefix: str, value: Column) -> Column:
    """Prefix the value with its feature type. Null is treated as a separate category."""
    return F.concat_ws("", F.lit(prefix), value)
