"""Score and vote distributions across the catalogue and over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.exact import rounded_mean, rounded_ratio
from filmsieve.functions.labels import RATING_LEVELS, UNSCORED_LEVEL

TREND_YEARS = (2000, 2020)


def rating_level_counts(movies: DataFrame) -> DataFrame:
    """Count films per rating level, sorted alphabetically by level."""
    counts = movies.groupBy("rating_level").agg(F.count("*").alias("movie_count"))
    return counts.orderBy("rating_level")


def rating_level_share(valid: DataFrame) -> DataFrame:
    """Return the count and percentage of films per rating level, highest level first."""
    level_counts = [
        F.struct(
            F.lit(level).alias("rating_level"),
            F.count_if(F.col("rating_level") == level).alias("movie_count"),
        )
        for level in (*RATING_LEVELS, UNSCORED_LEVEL)
    ]
    return (
        valid.agg(F.array(*level_counts).alias("levels"), F.count("*").alias("films"))
        .select(F.inline("levels"), "films")
        .filter(F.col("movie_count") > 0)
        .withColumn("percentage", rounded_ratio(F.col("movie_count") * 100, "films", 2))
        .drop("films")
    )


def decade_avg_rating(movies: DataFrame) -> DataFrame:
    """Return the unrounded mean score per known decade, including unrated films scored as 0."""
    means = movies.groupBy("decade").agg(F.avg("rating_score").alias("mean_score"))
    return means.filter(F.col("decade") > 0).orderBy("decade")


def decade_counts(movies: DataFrame) -> DataFrame:
    """Count films per known decade."""
    counts = movies.groupBy("decade").agg(F.count("*").alias("movie_count"))
    return counts.filter(F.col("decade") > 0).orderBy("decade")


def yearly_trend(valid: DataFrame, years: tuple[int, int] = TREND_YEARS) -> DataFrame:
    """Return film count, mean score and total votes per year in the inclusive ``years`` range."""
    return (
        valid.filter(F.col("year").between(*years))
        .groupBy("year")
        .agg(
            F.count("*").alias("total_movies"),
            rounded_mean("rating_score").alias("avg_rating"),
            F.sum("rating_count").alias("total_ratings"),
        )
        .orderBy("year")
    )


def year_average(df: DataFrame) -> DataFrame:
    """Return the row count and unrounded mean score per year."""
    return (
        df.groupBy("year")
        .agg(
            F.count("*").alias("valid_count"), F.avg("rating_score").alias("mean_score")
        )
        .orderBy("year")
    )
