"""Film rankings: top rated, most voted and a weighted ranking of all films."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.exact import exact_score, exact_sum, rounded_ratio
from filmsieve.functions.lists import distinct_genres
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.ordered import add_global_row_number, top_per_group
from filmsieve.schema import ACCLAIMED_SCORE, MIN_VOTES
from filmsieve.workspace import materialize

_FILM_COLUMNS = ("movie_id", "title", "rating_score", "rating_count")
TOP_RATED_COLUMNS = (
    "movie_id",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "decade",
    "genres_array",
)


def _ranking_order(score_col: str = "rating_score") -> list[Column]:
    return [F.desc(score_col), F.desc("rating_count"), F.asc("movie_id")]


def top_rated(
    valid: DataFrame, min_score: float = ACCLAIMED_SCORE, k: int = 100
) -> DataFrame:
    """Return the top ``k`` films scoring at least ``min_score``, breaking ties by most votes."""
    acclaimed = valid.filter(F.col("rating_score") >= min_score).select(
        *TOP_RATED_COLUMNS
    )
    return acclaimed.orderBy(*_ranking_order()).limit(k)


def most_rated(valid: DataFrame, k: int = 50) -> DataFrame:
    """Return the score and vote count of the ``k`` films with the most votes."""
    top_k = valid.orderBy(F.desc("rating_count"), "movie_id").limit(k)
    return top_k.select("rating_score", "rating_count")


def genre_year_best_films(valid: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` highest-rated films per genre and year."""
    exploded = explode_non_null(
        valid.filter(F.isnotnull("year")), distinct_genres(), "genre"
    )
    top_k = top_per_group(exploded, ["genre", "year"], _ranking_order(), k)
    return top_k.select("genre", "year", "place", *_FILM_COLUMNS)


def weighted_film_ranking(valid: DataFrame, prior_votes: int = MIN_VOTES) -> DataFrame:
    """Rank films by Bayesian average, adding ``prior_votes`` votes at the global mean score.

    Scores with few votes shrink towards the mean, while those with many votes barely change.
    """
    films = materialize(valid.select(*_FILM_COLUMNS), "ranked-films")
    score_sum, film_count = films.agg(exact_sum(), F.count("*")).first()
    # A scale of 12 leaves room to multiply by the vote count and to round without overflow.
    decimal_type = "decimal(24,12)"
    prior_sum = F.lit(
        round(score_sum * prior_votes / film_count, 12) if film_count else 0
    ).cast(decimal_type)
    observed_sum = (exact_score("rating_score") * F.col("rating_count")).cast(
        decimal_type
    )
    total_votes = F.col("rating_count").cast("long") + prior_votes
    weighted = films.withColumn(
        "weighted_score", rounded_ratio(observed_sum + prior_sum, total_votes, 6)
    )
    return add_global_row_number(
        weighted, _ranking_order("weighted_score"), "film_rank"
    )
