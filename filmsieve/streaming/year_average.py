"""Streaming mean score per release year, handling rating changes, year changes and delistings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmsieve.operators import yearly_totals
from filmsieve.operators.updates import filter_accepted_deliveries, latest_per_film
from filmsieve.sources.stored import VersionedTableStore, MergeOnReadTable
from filmsieve.streaming.live import LiveTable, batch_label


class YearAverage(LiveTable):
    """Valid film count, mean score and total votes per year, using each film's latest update.

    Streaming aggregations cannot retract rows. Instead, each batch looks up the stored versions of
    its films, upserts newer versions along with their previous entry, and publishes the previous
    batch's totals plus the deltas. Duplicate and stale updates have no effect.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.films = MergeOnReadTable(
            spark, f"{output}/films", ["movie_id"], latest_per_film, found_by="movie_id"
        )
        self.totals = VersionedTableStore(spark, f"{output}/totals")

    def read(self) -> DataFrame:
        return self.totals.read(
            max(self.totals.names(), default=batch_label(0))
        ).select(
            "year",
            F.col("films").alias("valid_count"),
            (F.col("scores").cast("double") / F.col("films")).alias("mean_score"),
            F.col("votes").alias("total_votes"),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        contribution = yearly_totals.film_contribution(~F.col("delisted")).alias(
            "entry"
        )
        crawls = filter_accepted_deliveries(stream).select(
            "movie_id", "crawled_at", "update_id", contribution
        )
        return crawls.writeStream.foreachBatch(self._apply)

    def _apply(self, crawls: DataFrame, batch_id: int) -> None:
        stored_df = (
            self.films.versions_before(batch_id, crawls)
            if batch_id
            else crawls.limit(0)
        )
        upserted_df = self.films.add(batch_id, _get_newer_crawls(crawls, stored_df))
        deltas = yearly_totals.compute_deltas(upserted_df, "former_entry", "entry")
        if batch_id:
            deltas = deltas.unionByName(self.totals.read(batch_label(batch_id - 1)))
        self.totals.publish(batch_label(batch_id), yearly_totals.sum_deltas(deltas))


def _get_newer_crawls(crawls: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each film's latest crawl if newer than any stored one, with the previous entry."""
    version = F.struct("crawled_at", "update_id")
    matched_df = stored_df.join(
        crawls.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    current_df = latest_per_film(matched_df).select(
        "movie_id", version.alias("held"), F.col("entry").alias("former_entry")
    )
    joined_df = latest_per_film(crawls).join(current_df, "movie_id", "left")
    return joined_df.filter(F.isnull("held") | (version > F.col("held"))).drop("held")
