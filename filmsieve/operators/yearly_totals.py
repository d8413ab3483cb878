"""Totals per release year, maintained incrementally by adding and retracting individual films.

Scores are summed as decimals, so retracting a film introduces no rounding error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.exact import exact_score
from filmsieve.functions.labels import has_trusted_rating

_SCORE_SUM_TYPE = "decimal(38,16)"


def film_contribution(is_listed: Column | bool = True) -> Column:
    """Return a struct of a film's year, score and votes for the totals, or null if not valid."""
    is_valid = F.lit(is_listed) & has_trusted_rating() & F.isnotnull("year")
    return F.when(is_valid, F.struct("year", "rating_score", "rating_count"))


def compute_deltas(
    changes: DataFrame, old_column: str, new_column: str, *keys: str
) -> DataFrame:
    """Compute signed ``films``, ``scores`` and ``votes`` deltas per year.

    Each row retracts the contribution in ``old_column`` and adds the one in ``new_column``.
    """
    signed_entries = F.explode(
        F.create_map(F.lit(-1), old_column, F.lit(1), new_column)
    ).alias("sign", "entry")
    sign = F.col("sign")
    return (
        changes.select(*keys, signed_entries)
        .filter(F.isnotnull("entry"))
        .groupBy(*keys, "entry.year")
        .agg(
            F.sum(sign).alias("films"),
            F.sum(exact_score(sign * F.col("entry.rating_score")))
            .cast(_SCORE_SUM_TYPE)
            .alias("scores"),
            F.sum(sign * F.col("entry.rating_count")).alias("votes"),
        )
    )


def sum_deltas(deltas: DataFrame) -> DataFrame:
    """Sum existing totals and deltas per year, dropping years with no films."""
    sums = [F.sum(name).alias(name) for name in ("films", "scores", "votes")]
    return deltas.groupBy("year").agg(*sums).filter(F.col("films") > 0)
