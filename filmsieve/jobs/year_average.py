"""Compute the mean score per year directly from CSV files, timing the load and query phases.

This lightweight job does not repair or deduplicate records, so it is useful for a quick check of
new files and for benchmarking cluster sizes.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmsieve.operators.cleaning import filter_valid_raw_records
from filmsieve.reports.ratings import year_average
from filmsieve.sources.csv_files import read_csv_lines
from filmsieve.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class YearAverageResult:
    """The averages ordered by year, the valid row count, and the load and query times."""

    averages: DataFrame
    valid_count: int
    load_seconds: float
    query_seconds: float


@contextmanager
def cached_ratings(raw: DataFrame) -> Iterator[DataFrame]:
    """Cache and yield the year and score of rows with a valid rating, unpersisting on exit."""
    ratings = filter_valid_raw_records(raw).select("year", "rating_score").cache()
    try:
        yield ratings
    finally:
        ratings.unpersist()


def average_by_year(
    spark: SparkSession, source: str, columns: Sequence[str] | None = None
) -> YearAverageResult:
    """Load, cache and count the valid rows at ``source``, then average their scores by year."""
    start_time = time.perf_counter()
    with cached_ratings(read_csv_lines(spark, source, columns)) as ratings:
        valid_count = ratings.count()
        load_end = time.perf_counter()
        logger.info(
            "loaded %d valid rows in %.2f s", valid_count, load_end - start_time
        )
        averages = materialize(year_average(ratings), "year-averages").orderBy("year")
        query_end = time.perf_counter()
        logger.info("averaged them in %.2f s", query_end - load_end)
    return YearAverageResult(
        averages, valid_count, load_end - start_time, query_end - load_end
    )
