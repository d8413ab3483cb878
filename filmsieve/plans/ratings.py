"""Score and vote queries: distributions, trends, rankings and popularity versus quality."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.plans.inputs import load_top_rated_films, films, load_valid_films
from filmsieve.reports import popularity, rankings, ratings

_RATING_COLUMNS = ("rating_score", "rating_count")


def decade_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per decade across all cleaned films."""
    return ratings.decade_avg_rating(films(spark, data_dir, "decade", "rating_score"))


def rating_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned films per rating level."""
    return ratings.rating_level_counts(films(spark, data_dir, "rating_level"))


def rating_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of valid films per rating level."""
    return ratings.rating_level_share(load_valid_films(spark, data_dir, "rating_level"))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, mean score and total votes per year from 2000 to 2020."""
    return ratings.yearly_trend(
        load_valid_films(spark, data_dir, "year", *_RATING_COLUMNS)
    )


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-rated valid films with a score of at least 8.5."""
    return load_top_rated_films(spark, data_dir)


def top_rated_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the 100 top-rated films by decade."""
    return ratings.decade_counts(load_top_rated_films(spark, data_dir))


def most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and vote count of the 50 valid films with the most votes."""
    return rankings.most_rated(
        load_valid_films(spark, data_dir, "movie_id", *_RATING_COLUMNS)
    )


def weighted_film_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid films by vote-weighted score."""
    valid_films = load_valid_films(
        spark, data_dir, "movie_id", "title", *_RATING_COLUMNS
    )
    return rankings.weighted_film_ranking(valid_films)


def join_yearly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid film from 2014 to 2023 to its year's median vote count."""
    valid_films = load_valid_films(
        spark, data_dir, "movie_id", "year", "title", *_RATING_COLUMNS
    )
    return popularity.join_yearly_median(valid_films)


def acclaim_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high-score, low-vote films with low-score, high-vote films from 2014 to 2023."""
    return popularity.acclaim_vs_popularity(
        load_valid_films(spark, data_dir, "year", *_RATING_COLUMNS)
    )


def film_year_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each valid film within its release year, by score and by votes."""
    return popularity.film_year_standing(
        load_valid_films(spark, data_dir, "movie_id", "year", *_RATING_COLUMNS)
    )


def popularity_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between votes and scores, overall and per decade."""
    return popularity.popularity_score_correlation(
        load_valid_films(spark, data_dir, "decade", *_RATING_COLUMNS)
    )
