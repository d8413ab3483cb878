"""Genre reports: film counts, scores, co-occurrence and trends."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.functions.exact import exact_score, rounded_ratio
from filmsieve.functions.lists import (
    distinct_countries,
    distinct_genres,
    append_total_marker,
)
from filmsieve.operators.distributions import add_cumulative_counts, compare_to_median
from filmsieve.operators.entries import explode_non_null, explode_pairs
from filmsieve.operators.itemsets import find_frequent_itemsets
from filmsieve.operators.ordered import top_per_group
from filmsieve.workspace import materialize

VOTE_PERCENTILES = (25, 50, 75, 90, 95)


def _count_by_genre(movies: DataFrame, *group_cols: str) -> DataFrame:
    exploded = explode_non_null(movies, "genres_array", "genre")
    return exploded.groupBy(*group_cols, "genre").agg(F.count("*").alias("movie_count"))


def _movie_count_order() -> list[Column]:
    return [F.desc("movie_count"), F.asc("genre")]


def top_genres(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequently listed genres, counting duplicates within a film."""
    return _count_by_genre(movies).orderBy(*_movie_count_order()).limit(k)


def decade_top_genres(valid: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequently listed genres for each known decade."""
    counts = _count_by_genre(valid.filter(F.col("decade") > 0), "decade")
    top_k = top_per_group(counts, ["decade"], _movie_count_order(), k)
    return top_k.orderBy("decade", "place").drop("place")


def genre_stats(valid: DataFrame) -> DataFrame:
    """Return count, mean score and exact lower median score per genre, highest count first."""
    counts = (
        explode_non_null(valid, "genres_array", "genre")
        .groupBy("genre", "rating_score")
        .count()
    )
    score = exact_score("rating_score")
    median = F.max(F.when(compare_to_median() == 0, score))
    return (
        add_cumulative_counts(counts, "rating_score", ["genre"], few_values=True)
        .groupBy("genre")
        .agg(
            F.sum("count").alias("movie_count"),
            rounded_ratio(F.sum(score * F.col("count")), F.sum("count"), 2).alias(
                "avg_rating"
            ),
            F.round(median, 2).cast("double").alias("median_rating"),
        )
        .orderBy(*_movie_count_order())
    )


def genre_pairs(valid: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequently co-occurring genre pairs, labelled ``first + second``.

    Pairs are generated once per distinct combination of genres, not once per film.
    """
    combinations = valid.groupBy(
        F.sort_array(distinct_genres()).alias("genres")
    ).count()
    return (
        explode_pairs(combinations, "genres", "first", "second")
        .groupBy("first", "second")
        .agg(F.sum("count").alias("pair_count"))
        .orderBy(F.desc("pair_count"), "first", "second")
        .limit(k)
        .select(F.concat_ws(" + ", "first", "second").alias("genre_pair"), "pair_count")
    )


def frequent_genre_sets(
    valid: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more genres that reach ``min_support`` among films with a genre.

    ``lift`` is the ratio of observed support to the support expected if genres were independent.
    """
    baskets = materialize(
        valid.groupBy(F.sort_array(distinct_genres()).alias("items")).agg(
            F.count("*").alias("count"), F.sum("rating_score").alias("scores")
        ),
        "baskets",
    ).filter(F.size("items") > 0)
    total_films = baskets.agg(F.sum("count")).first()[0] or 0
    itemsets = find_frequent_itemsets(baskets, ceil(total_films * min_support)).select(
        "items",
        F.array_join("items", "/").alias("genre_set"),
        F.size("items").alias("set_size"),
        F.col("count").alias("movie_count"),
        (F.col("scores") / F.col("count")).alias("mean_score"),
        F.try_divide("count", F.lit(total_films)).alias("support"),
    )
    genre_support = itemsets.filter(F.col("set_size") == 1).select(
        F.col("genre_set").alias("genre"), F.col("support").alias("own_support")
    )
    return (
        explode_non_null(itemsets.filter(F.col("set_size") > 1), "items", "genre")
        .join(genre_support, "genre")
        .groupBy("genre_set", "set_size", "movie_count", "mean_score", "support")
        .agg((F.col("support") / F.product("own_support")).alias("lift"))
    )


def genre_share_trend(valid: DataFrame) -> DataFrame:
    """Return each genre's yearly film share, prior-year share and five-year rolling mean score."""
    # A null genre marks the yearly total. The windows run over one row per genre and year.
    counts = (
        valid.filter(F.isnotnull("year"))
        .withColumn("genre", F.explode(append_total_marker(distinct_genres())))
        .groupBy("genre", "year")
        .agg(F.count("*").alias("movie_count"), F.sum("rating_score").alias("scores"))
    )
    genre_window = Window.partitionBy("genre").orderBy("year")
    prior_year_window = genre_window.rangeBetween(-1, -1)
    five_year_window = genre_window.rangeBetween(-4, 0)
    windowed = counts.withColumns(
        {
            "count_before": F.sum("movie_count").over(prior_year_window),
            "five_year_score": F.sum("scores").over(five_year_window)
            / F.sum("movie_count").over(five_year_window),
        }
    )

    def compute_share(count_col: str) -> Column:
        year_total = F.max(F.when(F.isnull("genre"), F.col(count_col))).over(
            Window.partitionBy("year")
        )
        return F.coalesce(count_col, F.lit(0)) / year_total

    return windowed.select(
        "genre",
        "year",
        "movie_count",
        compute_share("movie_count").alias("film_share"),
        compute_share("count_before").alias("previous_share"),
        "five_year_score",
    ).filter(F.isnotnull("genre"))


def genre_country_decade_totals(valid: DataFrame) -> DataFrame:
    """Build a cube over genre, country and decade, where null means "all".

    A film counts once in each cell it belongs to, so a subtotal is not the sum of its child cells.
    """
    measure_cols = ("movie_count", "scores", "total_votes")
    per_decade = (
        valid.withColumn(
            "country", F.explode(append_total_marker(distinct_countries()))
        )
        .withColumn("genre", F.explode(append_total_marker(distinct_genres())))
        .groupBy("genre", "country", "decade")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("rating_score").alias("scores"),
            F.sum("rating_count").alias("total_votes"),
        )
    )
    # Each film belongs to exactly one decade, so the measures are additive across decades.
    cube = (
        per_decade.withColumn(
            "decade", F.explode(append_total_marker(F.array("decade")))
        )
        .groupBy("genre", "country", "decade")
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
    )
    mean_score = (F.col("scores") / F.col("movie_count")).alias("mean_score")
    return cube.select(
        "genre", "country", "decade", "movie_count", mean_score, "total_votes"
    )


def vote_quantiles(
    valid: DataFrame, percentiles: Sequence[int] = VOTE_PERCENTILES, accuracy: int = 400
) -> DataFrame:
    """Estimate vote count percentiles per genre, with a rank error of at most n / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        explode_non_null(valid, distinct_genres(), "genre")
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.percentile_approx("rating_count", fractions, accuracy).alias("votes"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    exploded = quantiles.select(
        "genre", "movie_count", F.inline(F.arrays_zip("pct", "votes"))
    )
    return exploded.select("genre", "pct", "movie_count", "votes")
