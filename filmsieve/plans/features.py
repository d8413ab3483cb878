"""Queries that show each derived feature alongside its source column."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.functions import labels, numbers
from filmsieve.operators import entries
from filmsieve.operators.cleaning import with_director_list
from filmsieve.plans.inputs import films, load_raw_records


def parse_int_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's year, votes and collect count as integers by stripping non-digits."""
    int_columns = ("year", "rating_count", "collect_count")
    parsed_columns = [
        numbers.parse_int_digits(name).alias(f"parsed_{name}") for name in int_columns
    ]
    return load_raw_records(spark, data_dir).select(
        "movie_id", *int_columns, *parsed_columns
    )


def parse_decimal_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's score by stripping non-numeric characters."""
    parsed_score = numbers.parse_decimal_digits("rating_score").alias(
        "parsed_rating_score"
    )
    return load_raw_records(spark, data_dir).select(
        "movie_id", "rating_score", parsed_score
    )


def split_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's genres as an array."""
    return films(spark, data_dir, "movie_id", "genres", "genres_array")


def genres_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of genre entries per film."""
    return films(spark, data_dir, "movie_id", "genres", "genres_count")


def count_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of country entries per film."""
    return films(spark, data_dir, "movie_id", "countries", "countries_count")


def rating_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rating level: high, medium, low or unknown."""
    return films(spark, data_dir, "movie_id", "rating_score", "rating_level")


def decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's release decade."""
    return films(spark, data_dir, "movie_id", "year", "decade")


def split_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's directors as a string with normalized delimiters and as an array."""
    return with_director_list(films(spark, data_dir, "movie_id", "directors"))


def production_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each film as a co-production, domestic, imported or none of these."""
    film_countries = films(spark, data_dir, "movie_id", "countries")
    return film_countries.withColumn("film_type", labels.production_class("countries"))


def explode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film's genre, country and director lists into one row per entry."""
    film_lists = films(
        spark, data_dir, "movie_id", "genres_array", "countries", "directors"
    )
    return entries.explode_lists(film_lists)
