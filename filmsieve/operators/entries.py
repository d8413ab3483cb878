"""Explode a film's list columns into one row per entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName
from filmsieve.functions.lists import entries_after, split_countries, split_directors


def explode_non_null(df: DataFrame, array_col: ColumnOrName, name: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null entry, stored in the column ``name``.

    With a plain ``explode`` of a derived column, Spark infers a non-empty filter that evaluates the
    array two more times. ``explode_outer`` followed by a filter avoids this.
    """
    return df.withColumn(name, F.explode_outer(array_col)).filter(
        F.col(name).isNotNull()
    )


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per pair of entries, the earlier one in ``first_col``."""
    return (
        df.select("*", F.posexplode(array_col).alias("_position", first_col))
        .withColumn(second_col, F.explode(entries_after(array_col, "_position")))
        .drop("_position")
    )


def explode_lists(movies_df: DataFrame) -> DataFrame:
    """Return one row per film, list and trimmed entry, with its 1-based position in the list."""

    def to_struct(list_name: str, entries: Column) -> Column:
        return F.struct(F.lit(list_name).alias("list_name"), entries.alias("entries"))

    lists = F.array(
        to_struct("genre", F.col("genres_array")),
        to_struct("country", split_countries("countries")),
        to_struct("director", split_directors("directors")),
    )
    return (
        movies_df.select("movie_id", F.inline(lists))
        .select(
            "movie_id", "list_name", F.posexplode("entries").alias("position", "entry")
        )
        .select(
            "movie_id",
            "list_name",
            (F.col("position") + 1).alias("entry_no"),
            F.trim("entry").alias("entry"),
        )
    )
