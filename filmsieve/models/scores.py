"""Prediction of a film's score and rating level from metadata available before any votes."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.functions.labels import RATING_LEVELS, has_trusted_rating
from filmsieve.models import additive
from filmsieve.models.holdout import (
    EvaluationResult,
    evaluate_predictions,
    is_training,
    subset,
)
from filmsieve.schema import SCORE_RANGE
from filmsieve.workspace import materialize

INPUT_COLUMNS = (
    "movie_id",
    "rating_score",
    "rating_count",
    "rating_level",
    "decade",
    "genres_array",
    "countries",
    "directors",
)

# A typical score for each of RATING_LEVELS.
_TYPICAL_SCORES = (8.5, 7.0, 5.0)
_DIRECTOR_DAMPING = 1.5


def _estimate_scores(movies: DataFrame, label_col: str) -> DataFrame:
    return additive.estimate_target(
        movies.withColumn("subset", subset(has_trusted_rating())),
        target="rating_score",
        tags=F.array_append(additive.content_tags(), F.col("decade").cast("string")),
        keep=["movie_id", "subset", label_col],
        damping=_DIRECTOR_DAMPING,
        default=_TYPICAL_SCORES[1],
    )


def predict_score(movies: DataFrame) -> EvaluationResult:
    """Return a ``predicted_score`` for every film, including those unrated or with too few votes.

    The evaluation compares the RMSE with a baseline that always predicts the training mean.
    """
    min_score, max_score = map(F.lit, SCORE_RANGE)
    score = F.round(F.least(F.greatest("estimate", min_score), max_score), 4)
    estimates = _estimate_scores(movies, "rating_score")
    predictions = estimates.withColumn("predicted_score", score).drop("estimate")

    def compute_error_metrics(test_set: DataFrame, training: DataFrame) -> DataFrame:
        with_baseline = test_set.withColumn(
            "mean", training.agg(F.avg("rating_score")).scalar()
        )
        return with_baseline.agg(
            F.count("*").alias("test_films"),
            _root_mean_squared_error("predicted_score").alias("rmse"),
            _root_mean_squared_error("mean").alias("baseline_rmse"),
        )

    return evaluate_predictions("score model", predictions, compute_error_metrics)


def _root_mean_squared_error(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("rating_score")) ** 2))


def classify_rating_level(movies: DataFrame) -> EvaluationResult:
    """Return a ``predicted_level`` for every film, with its probability as ``confidence``.

    A logistic regression maps the estimated score to a level. Class weights are balanced, since it
    would otherwise predict medium for nearly every film. The evaluation is a confusion matrix.
    """
    films = materialize(_estimate_scores(movies, "rating_level"), "expected-scores")
    scored = _fit_level_classifier(films.filter(is_training())).transform(
        _with_features(films)
    )
    with_probabilities = scored.withColumn("chances", vector_to_array("probability"))
    best_position = F.array_position("chances", F.array_max("chances")).cast("int")
    predictions = with_probabilities.select(
        "movie_id",
        "subset",
        "rating_level",
        F.element_at(F.lit(list(RATING_LEVELS)), best_position).alias(
            "predicted_level"
        ),
        F.array_max("chances").alias("confidence"),
    )

    def compute_confusion_matrix(test_set: DataFrame, _: DataFrame) -> DataFrame:
        columns = ["rating_level", "predicted_level"]
        return (
            test_set.groupBy(*columns)
            .agg(F.count("*").alias("test_films"))
            .orderBy(*columns)
        )

    return evaluate_predictions("level model", predictions, compute_confusion_matrix)


def _with_features(films: DataFrame) -> DataFrame:
    return films.withColumn("features", array_to_vector(F.array("estimate")))


def _fit_level_classifier(training: DataFrame) -> LogisticRegressionModel:
    """Fit on a histogram of the estimates to avoid rescanning the films on each iteration."""
    # Add one synthetic example per level so that all three classes exist for any input.
    seed_examples = F.arrays_zip(
        F.lit(list(RATING_LEVELS)), F.lit(list(_TYPICAL_SCORES))
    )
    histogram = (
        training.select("rating_level", F.round("estimate", 2).alias("estimate"))
        .union(training.sparkSession.tvf.inline(seed_examples))
        .groupBy("rating_level", "estimate")
        .count()
    )
    level_total = F.sum("count").over(Window.partitionBy("rating_level"))
    examples = _with_features(histogram).withColumns(
        {
            "label": F.array_position(F.lit(list(RATING_LEVELS)), F.col("rating_level"))
            - 1,
            "weight": F.col("count") / level_total,
        }
    )
    return LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(examples)
