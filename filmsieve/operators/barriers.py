"""Predicate pushdown barriers that prevent expensive expressions from being re-evaluated.

Spark pushes a filter below a projection by inlining the projection's expressions. A predicate that
references a parsed number five times then parses it five more times per row. A filter cannot be
pushed below the generator that produces its column, so a one-element ``explode`` blocks pushdown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP = "_keep"


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations."""
    return df.withColumn(name, F.explode(F.array(value)))


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without re-evaluating their expressions."""
    return with_computed(df, _KEEP, condition).filter(_KEEP).drop(_KEEP)
