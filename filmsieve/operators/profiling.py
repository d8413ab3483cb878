"""Data profiling before and after cleaning. Each profile is a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions import as_column
from filmsieve.functions.exact import rounded_ratio
from filmsieve.functions.labels import has_trusted_rating
from filmsieve.operators import cleaning
from filmsieve.schema import CORRUPT_RECORD, MIN_VOTES

PREVIEW_COLUMNS = (
    "movie_id",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
)
NUMERIC_COLUMNS = ("year", "rating_score", "rating_count")

_STATISTICS = {
    "count": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}


def describe_schema(frame: DataFrame) -> DataFrame:
    """Return the name and data type of each column as a DataFrame, in schema order."""
    columns = [
        F.struct(F.lit(name).alias("column_name"), F.lit(data_type).alias("data_type"))
        for name, data_type in frame.dtypes
    ]
    return frame.sparkSession.tvf.inline(F.array(*columns))


def preview(parsed: DataFrame, rows: int = 5) -> DataFrame:
    """Return the main columns of the first ``rows`` records, sorted by id for determinism."""
    order = [F.asc_nulls_last(name) for name in PREVIEW_COLUMNS]
    return parsed.select(*PREVIEW_COLUMNS).orderBy(*order).limit(rows)


def cleaning_funnel(raw: DataFrame, median: Column | int | None = None) -> DataFrame:
    """Return one row with the record count after each cleaning stage and the counts removed.

    Pass the ``median`` year to avoid recomputing it.
    """
    if median is None:
        median = cleaning.clamped_median_year(cleaning.parse_movies(raw)).scalar()
    key = F.col("movie_id")
    if CORRUPT_RECORD in raw.columns:
        key = F.when(F.isnull(CORRUPT_RECORD), key)
    validated = cleaning.fill_missing(cleaning.parse_numbers(raw), median).select(
        key.alias("movie_id"), cleaning.value_fault().alias("fault")
    )
    has_key = F.isnotnull("movie_id")
    film_counts = validated.groupBy("movie_id").agg(
        F.count("*").alias("rows_read"),
        F.count("movie_id").alias("rows_keyed"),
        F.count_if(has_key & ~F.col("fault").eqNullSafe("no_rating")).alias(
            "rows_rated"
        ),
        F.count_if(has_key & F.isnull("fault")).alias("rows_in_range"),
    )
    stage_counts = film_counts.agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in film_counts.columns[1:]
        ],
        F.count_if(F.col("rows_in_range") > 0).alias("rows_clean"),
    )
    return stage_counts.withColumns(
        {
            "outliers_removed": F.col("rows_rated") - F.col("rows_in_range"),
            "duplicates_removed": F.col("rows_in_range") - F.col("rows_clean"),
            "total_removed": F.col("rows_keyed") - F.col("rows_clean"),
        }
    )


def null_profile(frame: DataFrame) -> DataFrame:
    """Return the null count and null ratio of each column that contains nulls."""
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(as_column(name).isNull()).alias("null_count"),
        )
        for name in frame.columns
    ]
    return (
        frame.agg(F.array(*null_counts).alias("columns"), F.count("*").alias("rows"))
        .select(F.inline("columns"), "rows")
        .filter(F.col("null_count") > 0)
        .select(
            "column_name",
            "null_count",
            F.try_divide("null_count", "rows").alias("null_ratio"),
        )
    )


def describe_numeric(
    frame: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max as doubles rather than strings."""
    summary_rows = [
        F.struct(
            F.lit(label).alias("summary"),
            *[statistic(name).cast("double").alias(name) for name in columns],
        )
        for label, statistic in _STATISTICS.items()
    ]
    return frame.agg(F.array(*summary_rows).alias("rows")).select(F.inline("rows"))


def valid_coverage(movies: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row with valid and scored counts and the percent of scored films filtered out."""
    counts = movies.agg(
        F.count_if(has_trusted_rating(min_votes)).alias("valid_count"),
        F.count("rating_score").alias("scored_count"),
    )
    filtered_count = F.col("scored_count") - F.col("valid_count")
    return counts.withColumn(
        "filtered_pct", rounded_ratio(filtered_count * 100, "scored_count", 1)
    )


def global_sum(frame: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's ``total``, for reconciliation between runs or systems."""
    return frame.agg(F.sum(column).alias("total"))
