"""Queries for the full cleaning pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.operators import cleaning
from filmsieve.plans.inputs import (
    films,
    load_parsed_records,
    load_raw_records,
    load_valid_films,
)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film with five derived features, the base table for all reports."""
    return films(spark, data_dir)


def valid_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned films with a positive score and at least 100 votes."""
    return load_valid_films(spark, data_dir)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have a value in at least one column."""
    return cleaning.drop_empty_rows(load_raw_records(spark, data_dir))


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have a film id."""
    return cleaning.require_key(load_raw_records(spark, data_dir))


def parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four numeric columns of records with a film id, leaving other columns unchanged."""
    return load_parsed_records(spark, data_dir)


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed records with missing lists set to ``Unknown`` and null summaries filled."""
    return cleaning.fill_constants(load_parsed_records(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed record's year before and after median imputation."""
    parsed = load_parsed_records(spark, data_dir)
    years = parsed.select(
        "movie_id", "title", parsed["year"].alias("parsed_year"), "year"
    )
    imputed = cleaning.impute_median(years)
    return imputed.withColumn(
        "imputed", ~imputed["year"].eqNullSafe(imputed["parsed_year"])
    )


def drop_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed records that have a score, votes or both."""
    return cleaning.drop_unrated(load_parsed_records(spark, data_dir))


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed records whose year, score and votes are in range or null."""
    return cleaning.filter_ranges(load_parsed_records(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the parsed records by film id, keeping the one with the most votes."""
    parsed = load_parsed_records(spark, data_dir)
    return cleaning.dedup_by_key(
        parsed, ["movie_id"], cleaning.dedup_order(parsed.columns)
    )


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw year, score and votes directly to numbers; malformed values become null."""
    return cleaning.cast_lenient(load_raw_records(spark, data_dir))


def plain_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a valid rating, without running the main cleaning pipeline."""
    return cleaning.filter_valid_raw_records(load_raw_records(spark, data_dir))
