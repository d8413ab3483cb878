"""Diff two full catalogue exports to find added, removed and changed movies."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmsieve.operators import cleaning
from filmsieve.schema import RAW_COLUMNS
from filmsieve.sources.csv_files import read_csv
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.workspace import scratch_scope

logger = logging.getLogger(__name__)

ADDED, REMOVED, CHANGED, UNCHANGED = OUTCOMES = (
    "added",
    "removed",
    "changed",
    "unchanged",
)
_COMPARED_COLUMNS = RAW_COLUMNS[1:]


class CatalogDiff(NamedTuple):
    """The stored ``compare_films`` rows that differ, and the movie count per change type."""

    changes: DataFrame
    counts: dict[str, int]


def diff_exports(
    spark: SparkSession,
    old_source: str,
    new_source: str,
    output: str,
    columns: Sequence[str] | None = None,
) -> CatalogDiff:
    """Clean two CSV exports and write the movies that differ to ``<output>/changes``.

    Missing years on both sides are imputed with the old export's median, so that a shift in the
    median does not flag every movie without a year as changed.
    """
    with scratch_scope():
        exports = [
            _read_records(spark, source, columns) for source in (old_source, new_source)
        ]
        median_year = F.lit(
            cleaning.median_year(cleaning.parse_movies(exports[0]))
        ).cast("int")
        old, new = (
            cleaning.clean_movies(raw, RAW_COLUMNS, median_year) for raw in exports
        )
        compared = compare_films(old, new)
        observation = Observation()
        change = F.col("change")
        observed = compared.observe(
            observation, *[F.count_if(change == n).alias(n) for n in OUTCOMES]
        )
        changes = VersionedTableStore(spark, output).publish(
            "changes", observed.filter(change != UNCHANGED)
        )
    logger.info(
        "films: %s",
        ", ".join(f"{count} {name}" for name, count in observation.get.items()),
    )
    return CatalogDiff(changes, observation.get)


def compare_films(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``change``, ``changed_columns``, ``old`` and ``new`` per movie in either table."""
    before, after = F.col("old"), F.col("new")
    in_both = before.isNotNull() & after.isNotNull()
    changed_columns = [
        F.when(in_both & ~before[c].eqNullSafe(after[c]), c) for c in _COMPARED_COLUMNS
    ]
    change = (
        F.when(before.isNull(), ADDED)
        .when(after.isNull(), REMOVED)
        .when(F.size("changed_columns") > 0, CHANGED)
        .otherwise(UNCHANGED)
    )
    return (
        old.select("movie_id", F.struct(*_COMPARED_COLUMNS).alias("old"))
        .join(
            new.select("movie_id", F.struct(*_COMPARED_COLUMNS).alias("new")),
            "movie_id",
            "full",
        )
        .withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .select("movie_id", change.alias("change"), "changed_columns", "old", "new")
    )


def rating_changes(changes: DataFrame) -> DataFrame:
    """Project the change table to the old and new scores and vote counts."""
    return changes.select(
        "movie_id",
        "change",
        "changed_columns",
        F.col("old.rating_score").alias("old_score"),
        F.col("new.rating_score").alias("new_score"),
        F.col("old.rating_count").alias("old_votes"),
        F.col("new.rating_count").alias("new_votes"),
    )


def _read_records(
    spark: SparkSession, source: str, columns: Sequence[str] | None
) -> DataFrame:
    raw = read_csv(spark, source, columns).drop("file_name")
    return raw if "summary" in raw.columns else raw.withColumn("summary", F.lit(""))
