"""The two phases of the light year-average job, run on the raw table instead of on files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.jobs.year_average import cached_ratings
from filmsieve.operators.cleaning import filter_valid_raw_records
from filmsieve.plans.inputs import load_raw_records
from filmsieve.reports.ratings import year_average
from filmsieve.session import single_row


def cached_valid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache and count the raw records with a valid rating."""
    with cached_ratings(load_raw_records(spark, data_dir)) as ratings:
        valid_count = F.lit(ratings.count()).cast("long")
    return single_row(spark, valid_count.alias("valid_count"))


def plain_year_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per year of the raw records with a valid rating."""
    return year_average(
        filter_valid_raw_records(load_raw_records(spark, data_dir))
    ).drop("valid_count")
