"""Crawl activity and scores per genre, in sliding one-day windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmsieve.functions.lists import distinct_genres
from filmsieve.functions.periods import is_late, period_start
from filmsieve.operators.updates import filter_accepted_deliveries
from filmsieve.schema import UNKNOWN
from filmsieve.sources.buckets import sort_by_bucket, filter_matching_buckets
from filmsieve.sources.stored import VersionedTableStore, MergeOnReadTable
from filmsieve.streaming.live import LiveTable, batch_label, deduplicate_updates

WINDOW_HOURS = 24
SLIDE_HOURS = 6
ALLOWED_DELAY = timedelta(hours=24)

_KEYS = ("window_start", "genre")
_METRIC_COLUMNS = ("update_count", "scored", "scores")


class GenreActivity(LiveTable):
    """Update count and mean score per crawl-time window and genre.

    Genres come from a snapshot of the cleaned ``movies`` taken on the first run; a film without any
    counts as ``Unknown``. Lateness is based on each update's delay between crawl and receipt rather
    than on a watermark, so it does not depend on batch size, and late updates are retained.
    """

    def __init__(self, spark: SparkSession, output: str, movies: DataFrame) -> None:
        super().__init__(spark, output)
        self.movies = movies
        self.windows = MergeOnReadTable(spark, f"{output}/windows", _KEYS, _sum_metrics)
        self._intake = VersionedTableStore(spark, f"{output}/updates")

    def read(self) -> DataFrame:
        mean_score = F.try_divide("scores", "scored").alias("mean_score")
        return self.windows.read().select(*_KEYS, "update_count", mean_score)

    def set_aside(self) -> DataFrame:
        """Return the updates that arrived too late to be aggregated."""
        return self._intake.read().filter("too_late").drop("too_late")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        catalogue = self._film_genres()

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            on_time = self._intake.publish(batch_label(batch_id), updates).filter(
                ~F.col("too_late")
            )
            genres = filter_matching_buckets(catalogue, on_time, "movie_id")
            self.windows.add(batch_id, _aggregate_by_window(on_time, genres))

        too_late = is_late(ALLOWED_DELAY).alias("too_late")
        listed = filter_accepted_deliveries(stream).filter(~F.col("delisted"))
        columns = ("update_id", "movie_id", "crawled_at", "received_at", "rating_score")
        return deduplicate_updates(
            listed.select(*columns, too_late)
        ).writeStream.foreachBatch(process_batch)

    def _film_genres(self) -> DataFrame:
        """Return the genre snapshot from the first run, so retried batches give the same counts."""
        store = VersionedTableStore(self.spark, f"{self.output}/catalogue")
        if store.names():
            return store.read("genres")
        genres = self.movies.select("movie_id", distinct_genres().alias("genres"))
        return store.publish(
            "genres", sort_by_bucket(genres, "movie_id", across_files=True)
        )


def _aggregate_by_window(updates: DataFrame, catalogue: DataFrame) -> DataFrame:
    # Pre-aggregate by film and slide interval so a frequently crawled film cannot skew the join.
    slide = period_start("crawled_at", timedelta(hours=SLIDE_HOURS)).alias("slide")
    score = F.when(F.col("rating_score") > 0, F.col("rating_score"))
    per_film = updates.groupBy("movie_id", slide).agg(
        F.count("*").alias("update_count"),
        F.count(score).alias("scored"),
        F.sum(score).alias("scores"),
    )
    # Semi-join first, or the outer join would also shuffle unrelated films from the same buckets.
    matched = catalogue.join(
        updates.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    per_genre = (
        per_film.join(matched, "movie_id", "left")
        .withColumn("genre", F.explode_outer("genres"))
        .fillna({"genre": UNKNOWN})
    )
    window = F.window("slide", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    return _sum_metrics(per_genre.withColumn("window_start", window["start"]))


def _sum_metrics(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )
