"""Word count job: find the most frequent words in a directory of text files."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.reports.words import top_words
from filmsieve.sources.text_files import read_lines


def most_frequent_words(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in the files at ``source``, in rank order."""
    return top_words(read_lines(spark, source), k=k)
