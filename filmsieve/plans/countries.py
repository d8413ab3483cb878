"""Country queries: film counts, co-productions and distinct director counts."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.plans.inputs import load_top_rated_films, films, load_valid_films
from filmsieve.reports import countries


def top_rated_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent countries among the 100 top-rated films."""
    return countries.top_countries(load_top_rated_films(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count and mean score of each country with at least 10 valid films."""
    return countries.country_stats(
        load_valid_films(spark, data_dir, "countries", "rating_score")
    )


def coproduction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of co-productions, domestic films and imported films."""
    return countries.coproduction_stats(
        load_valid_films(spark, data_dir, "countries", "rating_score")
    )


def country_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-producing country pairs with their score and lift."""
    return countries.country_partners(
        load_valid_films(spark, data_dir, "countries", "rating_score")
    )


def directors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's approximate distinct director count, per decade and overall."""
    movies = films(spark, data_dir, "countries", "directors", "decade")
    return countries.directors_per_country(movies)
