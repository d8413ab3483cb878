"""Readers for the crawl's Parquet tables. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from filmsieve.schema import (
    LINE_SCHEMA,
    PACKED_FILE_SCHEMA,
    PLOT_SCHEMA,
    RAW_SCHEMA,
    UPDATE_SCHEMA,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "raw_movies": RAW_SCHEMA,
    "movie_files": PACKED_FILE_SCHEMA,
    "archive_files": PACKED_FILE_SCHEMA,
    "dump_files": PACKED_FILE_SCHEMA,
    "film_plots": PLOT_SCHEMA,
    "movie_updates": UPDATE_SCHEMA,
    "text_lines": LINE_SCHEMA,
}

# Limits the work and state updates per micro-batch.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their modification times.

    By default, Spark silently skips a file that is a week older than the newest it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the schema of table ``name``."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(folder)
    )
