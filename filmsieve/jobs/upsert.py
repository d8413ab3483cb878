"""Keep the stored movies table current by upserting batches of crawl updates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.operators import cleaning
from filmsieve.operators.updates import (
    filter_accepted_deliveries,
    latest_per_film,
    received_in_week,
    weekly_checksums,
)
from filmsieve.sources.stored import MergeOnReadTable

logger = logging.getLogger(__name__)


class FilmTable:
    """Cleaned movies stored under ``root``, each with the crawl time and id of its latest update.

    The latest row per movie always wins, and delisted movies are kept as tombstones, so merges are
    idempotent and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergeOnReadTable(spark, root, ["movie_id"], latest_per_film)

    def start_from(self, raw: DataFrame) -> None:
        """Clean the catalogue and write it as the initial load, unless the table already exists."""
        if self._table.batches():
            return
        update_defaults = {
            "update_id": F.lit(None).cast("long"),
            "crawled_at": F.lit(None).cast("timestamp"),
            "delisted": F.lit(False),
        }
        median_year = cleaning.median_year(cleaning.parse_movies(raw))
        movies = cleaning.clean_movies(raw, missing_year=median_year).withColumns(
            update_defaults
        )
        self._table.add(0, movies, {"median_year": median_year, "weeks": {}})

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert and soft-delete movies. Merging the same deliveries again has no effect.

        Missing years are imputed with the median year of the initial load.
        """
        self._add(deliveries, self._table.notes())

    def merge_by_week(self, deliveries: DataFrame) -> None:
        """Merge a stored feed week by week, skipping weeks last merged with the same checksum."""
        metadata = self._table.notes()
        for monday, checksum in weekly_checksums(deliveries).items():
            if metadata["weeks"].get(monday.isoformat()) == checksum:
                logger.info("the week of %s is merged already", monday)
                continue
            metadata["weeks"][monday.isoformat()] = checksum
            self._add(deliveries.filter(received_in_week(monday)), metadata)
            logger.info("merged the week of %s", monday)

    def read(self) -> DataFrame:
        """Return the active movies. ``last_update_id`` is null for those never updated."""
        active = (
            self._table.read().filter(~F.col("delisted")).drop("crawled_at", "delisted")
        )
        return active.withColumnRenamed("update_id", "last_update_id")

    def _add(self, deliveries: DataFrame, metadata: dict) -> None:
        latest = latest_per_film(filter_accepted_deliveries(deliveries)).drop(
            "received_at"
        )
        movies = cleaning.add_features(
            cleaning.fill_missing(latest, metadata["median_year"])
        )
        self._table.add(self._table.batches(), movies, metadata)
