"""Train/test split and holdout evaluation."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filmsieve.workspace import materialize

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Ids ending in these digits are held out, giving a deterministic 20% test set.
_TEST_DIGITS = ("0", "5")


class EvaluationResult(NamedTuple):
    """Predictions for all films, and the metrics computed on the test set."""

    predictions: DataFrame
    evaluation: list[Row]


def subset(is_labelled: Column) -> Column:
    """Assign labelled films to ``train`` or ``test``, and all others to ``unlabelled``."""
    is_test = F.substring("movie_id", -1, 1).isin(*_TEST_DIGITS)
    return F.when(is_labelled, F.when(is_test, TEST).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )


def is_training() -> Column:
    """Return whether the row belongs to the training set."""
    return F.col("subset") == TRAIN


def evaluate_predictions(
    model_name: str,
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame, DataFrame], DataFrame],
    *eval_only_columns: str,
) -> EvaluationResult:
    """Materialize the predictions and log the result of ``compute_metrics(test, training)``.

    ``eval_only_columns`` are used only to compute metrics and are dropped from the result.
    """
    materialized = materialize(predictions, "predictions")
    test_set = materialized.filter(F.col("subset") == TEST)
    evaluation = compute_metrics(test_set, materialized.filter(is_training())).collect()
    for metrics in evaluation:
        logger.info("%s on the test films: %s", model_name, metrics.asDict())
    return EvaluationResult(materialized.drop(*eval_only_columns), evaluation)
