"""History tables built from the update feed: rating history and weekly trend snapshots."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmsieve.functions.exact import rounded_ratio
from filmsieve.functions.periods import week_start
from filmsieve.operators import updates, yearly_totals
from filmsieve.operators.cleaning import fill_missing
from filmsieve.reports.ratings import TREND_YEARS
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.workspace import materialize

logger = logging.getLogger(__name__)

_SNAPSHOT_SCHEMA = "week_start date, year int, total_movies bigint, avg_rating double, total_ratings bigint"


def write_rating_history(deliveries: DataFrame, output: str) -> DataFrame:
    """Write each movie's score history to ``<output>/rating_history`` and return that table."""
    store = VersionedTableStore(deliveries.sparkSession, output)
    return store.publish("rating_history", updates.rating_history(deliveries))


def refresh_yearly_trend(
    movies: DataFrame,
    deliveries: DataFrame,
    median_year: int | None,
    output: str,
    reprocess_weeks: Collection[date] = (),
    years: tuple[int, int] = TREND_YEARS,
) -> DataFrame:
    """Snapshot the yearly trend as of the end of each week in the feed and return all snapshots.

    A snapshot reflects only the updates received by then, with their missing years imputed as
    ``median_year``. A week is written only if it is missing, its cumulative checksum has changed or
    its Monday is in ``reprocess_weeks``. The movies are read once, however many weeks are written.
    """
    store = VersionedTableStore(movies.sparkSession, output)
    published = store.names()
    checksums = updates.weekly_checksums(deliveries)
    deltas, cumulative_checksum = None, 0
    for monday, checksum in checksums.items():
        cumulative_checksum += checksum
        name = monday.isoformat()
        metadata = {"checksum": cumulative_checksum}
        if (
            monday not in reprocess_weeks
            and name in published
            and store.notes(name) == metadata
        ):
            continue
        if deltas is None:
            deltas = materialize(
                _compute_weekly_deltas(movies, deliveries, median_year), "changes"
            )
        store.publish(name, _build_snapshot(deltas, monday, years), notes=metadata)
        logger.info("stored the edition of %s", name)
    if not checksums:
        return movies.sparkSession.createDataFrame([], _SNAPSHOT_SCHEMA)
    return store.read()


def _compute_weekly_deltas(
    movies: DataFrame, deliveries: DataFrame, median_year: int | None
) -> DataFrame:
    """Compute weekly deltas to each year's totals. The baseline catalogue has a null week."""
    imputed = fill_missing(updates.filter_accepted_deliveries(deliveries), median_year)
    contribution = yearly_totals.film_contribution(~F.col("delisted")).alias("entry")
    weekly = imputed.groupBy("movie_id", week_start("received_at").alias("week")).agg(
        F.max(F.struct("crawled_at", "update_id", contribution)).alias("version")
    )
    # A movie's baseline version has a null crawl time, so it sorts before all of its updates.
    baseline = F.struct(yearly_totals.film_contribution().alias("entry")).alias(
        "version"
    )
    versions = weekly.unionByName(
        movies.select("movie_id", baseline), allowMissingColumns=True
    )
    # Each movie has at most one row per week here, regardless of how often it was crawled.
    window = Window.partitionBy("movie_id").orderBy("week")
    before = F.max("version").over(window.rowsBetween(Window.unboundedPreceding, -1))
    after = F.greatest(before, "version")
    transitions = versions.select(
        "week", before["entry"].alias("old"), after["entry"].alias("new")
    )
    return yearly_totals.compute_deltas(transitions, "old", "new", "week")


def _build_snapshot(
    deltas: DataFrame, monday: date, years: tuple[int, int]
) -> DataFrame:
    deltas_to_date = deltas.filter(F.isnull("week") | (F.col("week") <= monday))
    totals = yearly_totals.sum_deltas(
        deltas_to_date.filter(F.col("year").between(*years))
    )
    return totals.select(
        F.lit(monday).alias("week_start"),
        "year",
        F.col("films").alias("total_movies"),
        rounded_ratio("scores", "films", 2).alias("avg_rating"),
        F.col("votes").alias("total_ratings"),
    )
