"""Queries that build and maintain stored tables, and return what those hold afterwards."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.jobs import history, publish, views
from filmsieve.jobs.ingest import load_archive
from filmsieve.jobs.upsert import FilmTable
from filmsieve.operators import updates
from filmsieve.operators.cleaning import clean_movies, median_year
from filmsieve.plans.inputs import films, load_parsed_records, load_raw_records
from filmsieve.sources.tables import read_table
from filmsieve.workspace import materialize, create_scratch_folder


def archive_ingest_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The records of all usable archive files in one table; the other files are reported."""
    output = output or create_scratch_folder(spark, "archive")
    return load_archive(read_table(spark, data_dir, "archive_files"), output).records


def film_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the four named relations hold each film, asked in SQL."""
    return views.run_sql(
        materialize(films(spark, data_dir), "movies"), views.FILM_MEMBERSHIP
    )


def publish_movies_by_decade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and store the cleaned films by decade; return control figures as read back."""
    output = output or create_scratch_folder(spark, "published")
    return publish.summarize_by_decade(
        publish.publish_movies(films(spark, data_dir), output)
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The stored film table after all later crawls have been merged into it, week by week."""
    table = FilmTable(spark, output or create_scratch_folder(spark, "films"))
    table.start_from(load_raw_records(spark, data_dir))
    table.merge_by_week(read_table(spark, data_dir, "movie_updates"))
    return table.read()


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The stored history of each film's score, with the period in which each score held."""
    output = output or create_scratch_folder(spark, "history")
    return history.write_rating_history(
        read_table(spark, data_dir, "movie_updates"), output
    )


def yearly_trend_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The stored editions of the yearly trend, one for each week of the feed."""
    median = median_year(load_parsed_records(spark, data_dir))
    columns = ("movie_id", "year", "rating_score", "rating_count")
    return history.refresh_yearly_trend(
        clean_movies(load_raw_records(spark, data_dir), columns, median),
        read_table(spark, data_dir, "movie_updates"),
        median,
        output or create_scratch_folder(spark, "trend"),
    )


def weekly_vote_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The votes that each crawled film gained per week, with the risers ranked."""
    movies = films(spark, data_dir, "movie_id", "rating_count")
    return updates.weekly_vote_gains(
        movies, read_table(spark, data_dir, "movie_updates")
    )
