"""Temporary views for querying the catalogue with Spark SQL."""

from pyspark.sql import DataFrame

from filmsieve.operators.cleaning import filter_valid_movies, with_director_list
from filmsieve.reports.rankings import top_rated

ALL_FILMS = "movies"
VALID_FILMS = "valid_movies"
BEST_FILMS = "high_rate_movies"
CREDITED_FILMS = "valid_movies_with_dir"

# Joins all four views to show which ones contain each movie, along with its director list.
FILM_MEMBERSHIP = """
    SELECT film.movie_id,
           valid.movie_id IS NOT NULL AS is_valid,
           best.movie_id IS NOT NULL AS is_top_rated,
           credited.directors_clean,
           credited.directors_array
    FROM movies AS film
    LEFT JOIN valid_movies AS valid ON valid.movie_id = film.movie_id
    LEFT JOIN valid_movies_with_dir AS credited ON credited.movie_id = film.movie_id
    LEFT JOIN high_rate_movies AS best ON best.movie_id = film.movie_id
"""


def build_views(movies: DataFrame) -> dict[str, DataFrame]:
    """Build the views of all, valid and top-rated movies, and of valid movies with director lists."""
    valid = filter_valid_movies(movies)
    return {
        ALL_FILMS: movies,
        VALID_FILMS: valid,
        BEST_FILMS: top_rated(valid),
        CREDITED_FILMS: with_director_list(valid),
    }


def register_views(movies: DataFrame) -> None:
    """Register each DataFrame from ``build_views`` as a temporary view in its session."""
    for name, df in build_views(movies).items():
        df.createOrReplaceTempView(name)


def run_sql(movies: DataFrame, statement: str) -> DataFrame:
    """Register the views of ``movies`` and run a Spark SQL statement against them."""
    register_views(movies)
    return movies.sparkSession.sql(statement)
