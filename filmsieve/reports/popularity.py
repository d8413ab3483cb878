"""Reports comparing vote counts with scores: overlooked and overhyped films, and correlation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.exact import exact_sum, rounded_ratio
from filmsieve.functions.labels import classify_reception
from filmsieve.operators.distributions import (
    add_cumulative_counts,
    lower_median,
    cumulative_fraction,
    compare_to_median,
    value_distribution,
)
from filmsieve.operators.entries import explode_non_null
from filmsieve.operators.skew import hot_keys, size_aware_join
from filmsieve.workspace import materialize

RECENT_YEARS = (2014, 2023)

# Report labels for acclaimed but little-seen films, and for popular but poorly rated ones.
OVERLOOKED_LABEL = "叫好不叫座"
OVERHYPED_LABEL = "叫座不叫好"

# Maps each category to its label and whether its vote count is below (-1) or above (1) the median.
_CATEGORIES = {"overlooked": (OVERLOOKED_LABEL, -1), "overhyped": (OVERHYPED_LABEL, 1)}

# Low-cardinality columns, unlike the vote count.
_SCALES = ("rating_score",)


def join_yearly_median(
    valid: DataFrame, years: tuple[int, int] = RECENT_YEARS, accuracy: int | None = None
) -> DataFrame:
    """Join each film in ``years`` to its year's median vote count, computed by ``lower_median``."""
    films = valid.filter(F.col("year").between(*years))
    # One row per year of the range, so safe to broadcast.
    medians = F.broadcast(lower_median(films, "rating_count", ["year"], accuracy))
    return films.join(medians, "year").select(
        "movie_id",
        "year",
        "title",
        "rating_score",
        "rating_count",
        F.col("median").alias("median_rating_count"),
    )


def acclaim_vs_popularity(
    valid: DataFrame, years: tuple[int, int] = RECENT_YEARS
) -> DataFrame:
    """Return count, mean score and mean votes for overlooked and overhyped films (always two rows).

    Films are pre-aggregated by year and vote count. Both the exact medians and the totals are
    computed from those rows, which avoids joining the films to the yearly medians.
    """
    agg_exprs, category_rows = [], []
    for category, (label, median_side) in _CATEGORIES.items():
        score = F.when(
            classify_reception("rating_score", F.lit(median_side)) == category,
            F.col("rating_score"),
        )
        agg_exprs += [
            F.count(score).alias(category),
            exact_sum(score).alias(f"{category}_scores"),
        ]
        category_rows.append(
            _category_row(
                label, median_side, F.col(category), F.col(f"{category}_scores")
            )
        )
    counts = (
        valid.filter(F.col("year").between(*years))
        .groupBy("year", "rating_count")
        .agg(F.count("*").alias("count"), *agg_exprs)
    )
    cumulative = add_cumulative_counts(counts, "rating_count", ["year"])
    return cumulative.agg(F.array(*category_rows).alias("rows")).select(
        F.inline("rows")
    )


def _category_row(
    label: str, median_side: int, film_count: Column, score_sum: Column
) -> Column:
    def sum_category(value: Column) -> Column:
        return F.sum(F.when(compare_to_median() == median_side, value))

    total_votes = sum_category(film_count * F.col("rating_count"))
    return F.struct(
        F.lit(label).alias("category"),
        F.coalesce(sum_category(film_count), F.lit(0)).alias("movie_count"),
        rounded_ratio(sum_category(score_sum), sum_category(film_count), 2).alias(
            "avg_rating"
        ),
        rounded_ratio(total_votes, sum_category(film_count), 0).alias(
            "avg_rating_count"
        ),
    )


def film_year_standing(valid: DataFrame) -> DataFrame:
    """Return each film's cumulative distribution value for score and for votes within its year."""
    with_year = valid.filter(F.isnotnull("year"))
    films = materialize(
        with_year.select("movie_id", "year", "rating_score", "rating_count"), "films"
    )
    metrics_by_col = {
        "rating_score": [cumulative_fraction().alias("score_share")],
        "rating_count": [
            cumulative_fraction().alias("votes_share"),
            compare_to_median().alias("side"),
        ],
    }
    enriched = films
    for value_col, metrics in metrics_by_col.items():
        join_keys = ["year", value_col]
        distribution = value_distribution(
            films, value_col, ["year"], few_values=value_col in _SCALES
        )
        lookup = materialize(distribution.select(*join_keys, *metrics), "shares")
        enriched = size_aware_join(
            enriched, lookup, join_keys, "movie_id", hot=hot_keys(films, join_keys)
        )
    reception = classify_reception("rating_score", "side").alias("standing")
    return enriched.select("movie_id", "year", "score_share", "votes_share", reception)


def popularity_score_correlation(valid: DataFrame) -> DataFrame:
    """Compute Pearson (score vs. log votes) and Spearman correlation, for ``all`` and per decade.

    Films are pre-aggregated by score and vote count, and ranks are derived from cumulative counts,
    so individual films are never sorted.
    """
    scopes = F.array(
        F.lit("all"), F.when(F.col("decade") > 0, F.col("decade").cast("string"))
    )
    counts = (
        explode_non_null(valid, scopes, "scope")
        .groupBy("scope", "rating_score", "rating_count")
        .count()
    )
    joint_counts = centred = materialize(counts, "cells")
    for value_col, transform in (("rating_score", F.col), ("rating_count", F.log)):
        join_keys = ["scope", value_col]
        lookup = materialize(
            _compute_deviations(joint_counts, value_col, transform(value_col)),
            "deviations",
        )
        salt_key = F.struct("rating_score", "rating_count")
        centred = size_aware_join(
            centred, lookup, join_keys, salt_key, hot=hot_keys(joint_counts, join_keys)
        )
    agg_exprs = [
        F.coalesce(F.sum("count"), F.lit(0)).alias("movie_count"),
        _correlation("rating_score_offset", "rating_count_offset").alias("pearson"),
        _correlation("rating_score_rank", "rating_count_rank").alias("spearman"),
    ]
    is_overall = F.col("scope") == "all"
    overall = centred.filter(is_overall).agg(F.lit("all").alias("scope"), *agg_exprs)
    return overall.unionByName(
        centred.filter(~is_overall).groupBy("scope").agg(*agg_exprs)
    )


def _compute_deviations(
    joint_counts: DataFrame, value_col: str, measure: Column
) -> DataFrame:
    """Mean-centre each value's ``measure`` and average rank within its scope."""
    counts = joint_counts.groupBy("scope", value_col).agg(F.sum("count").alias("count"))
    totals = {"measured": measure * F.col("count")}
    cumulative = add_cumulative_counts(
        counts, value_col, ["scope"], few_values=value_col in _SCALES, totals=totals
    )
    group_size = F.col("group_size")
    # A constant column must have a deviation of exactly 0, without floating-point error.
    deviation = F.when(
        F.col("count") < group_size, measure - F.col("measured") / group_size
    ).otherwise(0.0)
    centred_rank = (F.col("below") + F.col("at_most") - group_size) / 2
    return cumulative.select(
        "scope",
        value_col,
        deviation.alias(f"{value_col}_offset"),
        centred_rank.alias(f"{value_col}_rank"),
    )


def _correlation(x_col: str, y_col: str) -> Column:
    """Aggregate two centred columns to a count-weighted correlation; null if either is all zero."""

    def sum_products(left: str, right: str) -> Column:
        return F.sum(F.col("count") * F.col(left) * F.col(right))

    denominator = F.sqrt(sum_products(x_col, x_col) * sum_products(y_col, y_col))
    clamped_numerator = F.greatest(
        -denominator, F.least(denominator, sum_products(x_col, y_col))
    )
    return F.try_divide(clamped_numerator, denominator)
