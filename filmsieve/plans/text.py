"""Word frequencies in the text corpus and in the plot summaries."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.plans.inputs import films
from filmsieve.reports import words
from filmsieve.sources.tables import read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of every word in the corpus."""
    return words.word_counts(read_table(spark, data_dir, "text_lines"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words."""
    return words.top_words(read_table(spark, data_dir, "text_lines"))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using a sketch, not exact counts."""
    return words.frequent_words(read_table(spark, data_dir, "text_lines"))


def genre_summary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overrepresented words in each genre's plot summaries."""
    return words.genre_summary_words(films(spark, data_dir, "genres_array", "summary"))
