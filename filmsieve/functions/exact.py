"""Means and ratios that are deterministic regardless of partitioning.

A floating-point sum depends on the order of its terms, so a mean exactly on a rounding tie, such
as 8.075, could round up in one run and down in the next, changing any ranking based on it.
These expressions use decimal sums and integer division instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column

# Preserves a score's full precision and allows summing 10^14 scores without overflow.
_SCORE_DECIMAL = "decimal(21,16)"
_JSON_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def exact_score(score: ColumnOrName) -> Column:
    """Cast a score to decimal, recovering the value as originally written."""
    return as_column(score).cast(_SCORE_DECIMAL)


def exact_sum(score: ColumnOrName = "rating_score") -> Column:
    """Return an aggregate for the exact decimal sum of scores."""
    return F.sum(exact_score(score))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide two non-negative numbers exactly and round half up; null on division by zero."""
    scale = 10**places
    denominator = F.nullif(denominator, F.lit(0))
    adjusted_numerator = as_column(numerator) * (2 * scale) + denominator
    return F.call_function("div", adjusted_numerator, denominator * 2) / float(scale)


def rounded_mean(score: ColumnOrName, places: int = 2) -> Column:
    """Return an aggregate for the exact mean of scores, rounded half up."""
    return rounded_ratio(exact_sum(score), F.count(score), places)


def rounded_stddev(score: ColumnOrName, places: int = 2) -> Column:
    """Return an aggregate for the sample standard deviation of scores, rounded half up.

    Casting to twelve decimal places first removes floating-point noise around rounding ties.
    """
    return F.round(F.stddev_samp(score).cast("decimal(18,12)"), places).cast("double")


def count_and_rating() -> list[Column]:
    """Return the ``movie_count`` and rounded ``avg_rating`` aggregates used by most reports."""
    return [
        F.count("*").alias("movie_count"),
        rounded_mean("rating_score").alias("avg_rating"),
    ]


def content_checksum() -> Column:
    """Return an aggregate checksum over all rows and columns, independent of row order."""
    # Serialize to JSON: a plain hash skips nulls, so it misses a value moving to another column.
    return F.sum(
        F.xxhash64(F.to_json(F.struct("*"), _JSON_TIMES)).cast("decimal(28,0)")
    )
