"""Director queries: rankings, careers and the co-direction network."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.plans.inputs import films, load_valid_films
from filmsieve.reports import directors, network


def prolific_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 directors with the most valid films."""
    return directors.prolific_directors(
        load_valid_films(spark, data_dir, "directors", "rating_score")
    )


def best_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 directors with the highest mean score over at least five valid films."""
    return directors.best_directors(
        load_valid_films(spark, data_dir, "directors", "rating_score")
    )


def steadiest_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 directors whose scores vary least over at least three valid films."""
    return directors.steadiest_directors(
        load_valid_films(spark, data_dir, "directors", "rating_score")
    )


def director_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's film count, active years, votes, mean score, top film and main genre."""
    columns = (
        "movie_id",
        "year",
        "rating_score",
        "rating_count",
        "genres_array",
        "directors",
    )
    return directors.director_profiles(load_valid_films(spark, data_dir, *columns))


def director_career_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's career timeline, with one row per film."""
    valid_films = load_valid_films(
        spark, data_dir, "movie_id", "year", "rating_score", "directors"
    )
    return directors.director_career_steps(valid_films)


def director_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-direction network."""
    return network.director_components(films(spark, data_dir, "directors"))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's influence score in the co-direction network."""
    return network.director_influence(films(spark, data_dir, "directors"))


def director_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path distances from the most connected director to the others."""
    return network.director_distances(films(spark, data_dir, "directors"))
