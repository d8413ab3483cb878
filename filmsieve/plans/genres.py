"""Genre queries: rankings, statistics, combinations and trends."""

from pyspark.sql import DataFrame, SparkSession

from filmsieve.plans.inputs import load_top_rated_films, films, load_valid_films
from filmsieve.reports import genres, rankings


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent genres across all cleaned films."""
    return genres.top_genres(films(spark, data_dir, "genres_array"))


def top_rated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent genres among the 100 top-rated films."""
    return genres.top_genres(load_top_rated_films(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, mean score and median score per genre."""
    return genres.genre_stats(
        load_valid_films(spark, data_dir, "genres_array", "rating_score")
    )


def decade_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres per decade."""
    return genres.decade_top_genres(
        load_valid_films(spark, data_dir, "decade", "genres_array")
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently co-occurring genre pairs."""
    return genres.genre_pairs(load_valid_films(spark, data_dir, "genres_array"))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent genre itemsets with their score and lift."""
    return genres.frequent_genre_sets(
        load_valid_films(spark, data_dir, "genres_array", "rating_score")
    )


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of valid films and its smoothed score per year."""
    valid_films = load_valid_films(
        spark, data_dir, "year", "genres_array", "rating_score"
    )
    return genres.genre_share_trend(valid_films)


def genre_year_best_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-rated valid films per genre and year."""
    columns = (
        "movie_id",
        "title",
        "year",
        "rating_score",
        "rating_count",
        "genres_array",
    )
    return rankings.genre_year_best_films(load_valid_films(spark, data_dir, *columns))


def genre_country_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film count, mean score and votes by genre, country and decade, with all subtotals."""
    columns = ("genres_array", "countries", "decade", "rating_score", "rating_count")
    return genres.genre_country_decade_totals(
        load_valid_films(spark, data_dir, *columns)
    )


def vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate vote count quantiles per genre."""
    return genres.vote_quantiles(
        load_valid_films(spark, data_dir, "genres_array", "rating_count")
    )
