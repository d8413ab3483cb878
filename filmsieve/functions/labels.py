"""Row-level category labels and flags for films."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column
from filmsieve.schema import ACCLAIMED_SCORE, HIGH_SCORE, MEDIUM_SCORE, MIN_VOTES

# Rating levels for films with a score, from highest to lowest.
RATING_LEVELS = ("high", "medium", "low")
UNSCORED_LEVEL = "unknown"

# The catalogue's home country, and the report labels of the four production classes.
HOME_COUNTRY = "中国"
CO_PRODUCTION = "中外合拍"
DOMESTIC = "纯国产"
IMPORTED = "纯引进"
OTHER_PRODUCTION = "其他"


def rating_level(score: ColumnOrName) -> Column:
    """Bin a score as ``high``, ``medium``, ``low`` (including unrated 0) or ``unknown`` (null)."""
    high, medium, low = RATING_LEVELS
    score = as_column(score)
    return (
        F.when(score < MEDIUM_SCORE, low)
        .when(score < HIGH_SCORE, medium)
        .when(score.isNotNull(), high)
        .otherwise(UNSCORED_LEVEL)
    )


def decade(year: ColumnOrName) -> Column:
    """Truncate a year to its decade; 0 if the year is null."""
    year = as_column(year)
    return F.coalesce(year - year % 10, F.lit(0))


def production_class(countries: ColumnOrName, home: str = HOME_COUNTRY) -> Column:
    """Classify a film by whether ``countries`` contains ``home`` and whether it has a comma."""
    countries = as_column(countries)
    has_home_country = countries.contains(home)
    is_multi_country = countries.contains(",")
    return (
        F.when(
            has_home_country,
            F.when(is_multi_country, CO_PRODUCTION).otherwise(DOMESTIC),
        )
        .when(~is_multi_country, IMPORTED)
        .otherwise(OTHER_PRODUCTION)
    )


def classify_reception(score: ColumnOrName, votes_vs_median: ColumnOrName) -> Column:
    """Label a film ``overlooked``, ``overhyped`` or ``ordinary``.

    Overlooked films are acclaimed with below-median votes. Overhyped films have a low score and
    above-median votes.
    """
    score = as_column(score)
    vote_comparison = as_column(votes_vs_median)
    return (
        F.when((score >= ACCLAIMED_SCORE) & (vote_comparison < 0), "overlooked")
        .when((score < MEDIUM_SCORE) & (vote_comparison > 0), "overhyped")
        .otherwise("ordinary")
    )


def has_trusted_rating(min_votes: int = MIN_VOTES) -> Column:
    """Check for a positive score (zero means unrated) and at least ``min_votes`` votes."""
    return (F.col("rating_score") > 0) & (F.col("rating_count") >= min_votes)
