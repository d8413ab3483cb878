"""Director reports: rankings, profiles and career histories.

The three rankings group by raw credit: ``Unknown`` is treated as a name, and a name that also
occurs with a leading space produces two rows unless ``trim_keys`` is set. Profiles and career
histories count each film once per distinct, known director.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.exact import (
    count_and_rating,
    exact_sum,
    rounded_ratio,
    rounded_stddev,
)
from filmsieve.functions.lists import (
    distinct_directors,
    distinct_genres,
    split_directors,
)
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.ordered import apply_partitioned_window


def director_credits(movies: DataFrame) -> DataFrame:
    """Explode each film into one row per distinct, known director, in a ``director`` column."""
    return explode_non_null(movies, distinct_directors(), "director")


def aggregate_credit_stats(valid: DataFrame, trim_keys: bool = False) -> DataFrame:
    """Compute film count, mean score and standard deviation per credit for the three rankings."""
    return (
        explode_non_null(valid, split_directors("directors"), "credit")
        .groupBy((F.trim("credit") if trim_keys else F.col("credit")).alias("director"))
        .agg(*count_and_rating(), rounded_stddev("rating_score").alias("rating_stddev"))
    )


def _top_directors(
    figures: DataFrame, order: Column, min_films: int, k: int
) -> DataFrame:
    ranked = figures.filter(F.col("movie_count") >= min_films).orderBy(
        order, "director"
    )
    return ranked.limit(k).withColumn("director", F.trim("director"))


def most_prolific(figures: DataFrame, k: int = 20) -> DataFrame:
    """Compute ``prolific_directors`` from the output of ``aggregate_credit_stats``."""
    return _top_directors(figures.drop("rating_stddev"), F.desc("movie_count"), 1, k)


def best_rated(figures: DataFrame, min_films: int = 5, k: int = 20) -> DataFrame:
    """Compute ``best_directors`` from the output of ``aggregate_credit_stats``."""
    return _top_directors(
        figures.drop("rating_stddev"), F.desc("avg_rating"), min_films, k
    )


def steadiest(figures: DataFrame, min_films: int = 3, k: int = 20) -> DataFrame:
    """Compute ``steadiest_directors`` from the output of ``aggregate_credit_stats``."""
    return _top_directors(figures, F.asc_nulls_last("rating_stddev"), min_films, k)


def prolific_directors(
    valid: DataFrame, k: int = 20, trim_keys: bool = False
) -> DataFrame:
    """Return the ``k`` directors with the most films."""
    return most_prolific(aggregate_credit_stats(valid, trim_keys), k)


def best_directors(
    valid: DataFrame, min_films: int = 5, k: int = 20, trim_keys: bool = False
) -> DataFrame:
    """Return the top ``k`` directors by rounded mean score, requiring at least ``min_films``."""
    return best_rated(aggregate_credit_stats(valid, trim_keys), min_films, k)


def steadiest_directors(
    valid: DataFrame, min_films: int = 3, k: int = 20, trim_keys: bool = False
) -> DataFrame:
    """Return the ``k`` directors whose scores have the lowest rounded standard deviation.

    Only directors with at least ``min_films`` films are ranked.
    """
    return steadiest(aggregate_credit_stats(valid, trim_keys), min_films, k)


def director_profiles(valid: DataFrame) -> DataFrame:
    """Return each director's film count, active years, votes, mean score, best film and main genre.

    Uses one aggregation and no join. Films are exploded by genre, and only the first genre row
    contributes to the totals. Partial aggregation emits one row per director per task, with a count
    per genre, so a hot key such as a studio credit does not skew the shuffle.
    """
    exploded = director_credits(valid).select(
        "*", F.posexplode_outer(distinct_genres()).alias("position", "genre")
    )
    is_first_genre = F.coalesce("position", F.lit(0)) == 0
    ranking_key = F.struct(-F.col("rating_score"), -F.col("rating_count"), "movie_id")
    film_count = F.sum(is_first_genre.cast("int"))
    # At this precision the division drops trailing digits, so floating-point error such as
    # 7.099999999999999 cannot change how a halfway value is rounded.
    score_sum = exact_sum(F.when(is_first_genre, F.col("rating_score"))).cast(
        "decimal(38,16)"
    )
    # Names are already trimmed, so this collation merges no groups. It makes Spark run ``mode`` in
    # a SortAggregate; ObjectHashAggregate would also sort, with a second copy of every row's key.
    exploded = exploded.withColumn(
        "director", F.collate("director", "UTF8_BINARY_RTRIM")
    )
    profiles = exploded.groupBy("director").agg(
        film_count.alias("movie_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum(F.when(is_first_genre, F.col("rating_count"))).alias("total_votes"),
        rounded_ratio(score_sum, film_count, 2).alias("avg_rating"),
        F.min(ranking_key)["movie_id"].alias("best_movie_id"),
        F.mode("genre", deterministic=True).alias("main_genre"),
    )
    return profiles.withColumn("director", F.col("director").cast("string"))


def director_career_steps(valid: DataFrame) -> DataFrame:
    """Number each director's films by year, adding the year gap, previous score and running mean.

    A studio credit can be a hot key, so a director's window may be split across tasks.
    """
    credits = director_credits(valid).select(
        "director", "movie_id", "year", "rating_score"
    )
    careers = apply_partitioned_window(
        credits,
        ["director"],
        ["year", "movie_id"],
        running={"film_no": F.lit(1), "scores": "rating_score"},
        previous={"previous_score": "rating_score", "previous_year": "year"},
    )
    return careers.select(
        *credits.columns,
        "film_no",
        "previous_score",
        (F.col("year") - F.col("previous_year")).alias("years_since"),
        (F.col("scores") / F.col("film_no")).alias("running_mean"),
    )
