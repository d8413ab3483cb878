"""Readers for plain UTF-8 text files, one row per line. Large files are split across tasks."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.sources.tables import FILES_PER_BATCH, file_stream_reader


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into the ``line_text`` column, without its line ending."""
    return spark.read.text(path).toDF("line_text")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of files arriving in ``folder``, in the same format as ``read_lines``."""
    return file_stream_reader(spark, files_per_batch).text(folder).toDF("line_text")
