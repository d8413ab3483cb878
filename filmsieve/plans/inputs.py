"""Input loaders for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.operators.cleaning import clean_movies, clean_valid_movies, parse_movies
from filmsieve.reports.rankings import TOP_RATED_COLUMNS, top_rated
from filmsieve.sources.tables import read_table


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw crawled catalogue."""
    return read_table(spark, data_dir, "raw_movies")


def load_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records that have a film id, with their numeric columns parsed."""
    return parse_movies(load_raw_records(spark, data_dir))


def films(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the cleaned films, selecting ``columns`` (all by default)."""
    return clean_movies(load_raw_records(spark, data_dir), columns)


def load_valid_films(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the cleaned films with a trusted rating, selecting ``columns`` (all by default)."""
    return clean_valid_movies(load_raw_records(spark, data_dir), columns)


def load_top_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 100 top-rated valid films with a score of at least 8.5."""
    return top_rated(load_valid_films(spark, data_dir, *TOP_RATED_COLUMNS))
