"""Publish the cleaned movies so that reports do not have to clean them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.functions.labels import has_trusted_rating
from filmsieve.schema import VALUE_RANGES
from filmsieve.sources.stored import VersionedTableStore

MOVIES = "movies"


class InvalidCatalogError(ValueError):
    """Raised when the movies fail a data quality check required for publishing."""


def validate_movies(movies: DataFrame) -> None:
    """Raise ``InvalidCatalogError`` on null ids, duplicate ids or out-of-range values."""
    out_of_range = [
        F.count_if(~F.col(name).between(*bounds)).alias(f"{name} out of range")
        for name, bounds in VALUE_RANGES.items()
    ]
    per_id = movies.groupBy("movie_id").agg(
        F.count_if(F.isnull("movie_id")).alias("missing id"),
        F.greatest(F.count("movie_id") - 1, F.lit(0)).alias("repeated id"),
        *out_of_range,
    )
    totals = per_id.agg(
        *[F.sum(check).alias(check) for check in per_id.columns[1:]]
    ).first()
    violations = [
        f"{check} ({count} rows)" for check, count in totals.asDict().items() if count
    ]
    if violations:
        raise InvalidCatalogError(f"not published: {', '.join(violations)}")


def publish_movies(movies: DataFrame, output: str) -> DataFrame:
    """Write the movies to ``<output>/movies``, partitioned by decade, and return the stored table.

    The new files are validated before they replace all partitions of the old table at once. The
    data is not shuffled by decade because of skew: one decade holds a large share of the movies.
    """
    store = VersionedTableStore(movies.sparkSession, output)
    return store.publish(MOVIES, movies, partition_by=["decade"], check=validate_movies)


def read_movies(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest movies written to ``output`` by ``publish_movies`` or a catalogue job."""
    return VersionedTableStore(spark, output).read(MOVIES)


def summarize_by_decade(movies: DataFrame) -> DataFrame:
    """Compute control totals per decade over numeric, array and text columns."""
    return movies.groupBy("decade").agg(
        F.count("*").alias("movie_count"),
        F.count_if(has_trusted_rating()).alias("valid_count"),
        F.sum(F.coalesce("rating_count", F.lit(0))).alias("total_votes"),
        F.sum(F.size("genres_array")).alias("genre_entries"),
        F.sum(F.length("summary")).alias("summary_chars"),
    )
