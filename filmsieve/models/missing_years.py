"""Imputation of release years from directors, countries and genres, instead of a global median."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.models import additive
from filmsieve.models.holdout import EvaluationResult, evaluate_predictions, subset
from filmsieve.operators.cleaning import clamped_median_year, clean_movies, parse_movies
from filmsieve.schema import YEAR_RANGE

# A director's films cluster in time, so even one known year is a strong signal.
_DIRECTOR_DAMPING = 0.15


def infer_missing_years(raw: DataFrame) -> EvaluationResult:
    """Return a ``predicted_year`` for every film, along with its earliest valid crawled year.

    Takes raw records because cleaning hides which years were missing. The evaluation compares the
    mean absolute error with a baseline that always predicts the median.
    """
    crawled_years = (
        parse_movies(raw)
        .groupBy("movie_id")
        .agg(
            F.min(F.when(F.col("year").between(*YEAR_RANGE), F.col("year"))).alias(
                "known_year"
            )
        )
    )
    films = clean_movies(raw, ["movie_id", "genres_array", "countries", "directors"])
    films_with_year = films.join(crawled_years, "movie_id")
    estimates = additive.estimate_target(
        films_with_year.withColumn("subset", subset(F.isnotnull("known_year"))),
        target="known_year",
        tags=additive.content_tags(),
        keep=["movie_id", "subset", "known_year"],
        damping=_DIRECTOR_DAMPING,
        default=sum(YEAR_RANGE) / 2,
    )
    min_year, max_year = map(F.lit, YEAR_RANGE)
    year = F.round(F.least(F.greatest("estimate", min_year), max_year)).cast("int")
    predictions = estimates.withColumn("predicted_year", year).drop("estimate")
    return evaluate_predictions("year model", predictions, _compute_error_metrics)


def _compute_error_metrics(tested: DataFrame, training: DataFrame) -> DataFrame:
    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col("known_year")))

    median = clamped_median_year(
        training.select(F.col("known_year").alias("year"))
    ).scalar()
    return tested.withColumn("median", median).agg(
        F.count("*").alias("test_films"),
        mean_absolute_error("predicted_year").alias("mean_error"),
        mean_absolute_error("median").alias("baseline_mean_error"),
    )
