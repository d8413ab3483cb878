"""Data quality queries: catalogue profiles and cleaning audits."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.jobs.ingest import quarantine_rejects
from filmsieve.operators import audits, profiling
from filmsieve.plans.inputs import films, load_parsed_records, load_raw_records
from filmsieve.sources.file_audit import audit_packed
from filmsieve.sources.packed import refused_files
from filmsieve.sources.tables import read_table
from filmsieve.workspace import create_scratch_folder


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the first five parsed records."""
    return profiling.preview(load_parsed_records(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining and removed at each cleaning stage."""
    return profiling.cleaning_funnel(load_raw_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each column after parsing and before filling missing values."""
    return profiling.null_profile(load_parsed_records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the year, score and votes of the cleaned films."""
    return profiling.describe_numeric(
        films(spark, data_dir, *profiling.NUMERIC_COLUMNS)
    )


def valid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of scored films that the validity rule filters out."""
    return profiling.valid_coverage(
        films(spark, data_dir, "rating_score", "rating_count")
    )


def total_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the votes of all cleaned films as a control total for reconciliation."""
    return profiling.global_sum(films(spark, data_dir, "rating_count"), "rating_count")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, record count and structural errors of each packed CSV file."""
    return audit_packed(read_table(spark, data_dir, "movie_files"))


def archive_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive files that cannot be loaded, with their missing required columns."""
    return refused_files(read_table(spark, data_dir, "archive_files"))


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between stripping non-numeric characters and casting directly."""
    return audits.number_parse_audit(load_raw_records(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids and the columns in which their records conflict."""
    return audits.duplicate_conflicts(load_parsed_records(spark, data_dir))


def relisted_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films listed under multiple ids, each with its canonical listing."""
    listings = films(
        spark, data_dir, "movie_id", "title", "year", "rating_count", "directors"
    )
    return audits.relisted_films(listings)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the records that cleaning discards and return each with its rejection reason."""
    output = output or create_scratch_folder(spark, "quarantine")
    return quarantine_rejects(load_raw_records(spark, data_dir), output).drop("raw")
