"""Live tables defined by plain streaming aggregations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmsieve.functions.periods import is_late, period_start
from filmsieve.operators.updates import filter_accepted_deliveries, validate_updates
from filmsieve.reports.words import word_counts
from filmsieve.streaming.live import LiveAggregate, deduplicate_updates

_HOUR = timedelta(hours=1)


class WordCounts(LiveAggregate):
    """The frequency of every word in a stream of ``line_text``."""

    keys = ("word",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return word_counts(stream)


class LatestFilms(LiveAggregate):
    """The latest title, year, score and vote count of each listed film, plus its update count."""

    keys = ("movie_id",)
    _VALUES = ("title", "year", "rating_score", "rating_count")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        update = F.struct("crawled_at", "update_id", "delisted", *self._VALUES).alias(
            "update"
        )
        updates = filter_accepted_deliveries(stream).select(
            "update_id", "received_at", "movie_id", update
        )
        return (
            deduplicate_updates(updates)
            .groupBy("movie_id")
            .agg(F.max("update").alias("last"), F.count("*").alias("update_count"))
            .select("movie_id", "last.*", "update_count")
        )

    def read(self) -> DataFrame:
        listed = super().read().filter(~F.col("delisted"))
        return listed.select(
            "movie_id", "update_id", "crawled_at", *self._VALUES, "update_count"
        )


class HourlyQuality(LiveAggregate):
    """Data quality metrics for the feed, per UTC hour of receipt.

    ``delivery_count`` includes duplicates. The other metrics count deduplicated updates: total,
    rejected, delisted, and late (received more than an hour after being crawled).
    """

    keys = ("hour_start",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        hour = period_start("received_at", _HOUR).alias("hour_start")
        flagged = validate_updates(stream).select(
            hour,
            "update_id",
            "received_at",
            "delisted",
            F.isnotnull("reason").alias("rejected"),
            is_late(_HOUR).alias("late"),
        )
        # Streaming does not support distinct counts, so add one flagged row per unique update.
        deduplicated = deduplicate_updates(flagged).drop("received_at")
        return (
            deduplicated.unionByName(stream.select(hour), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                F.count_if(F.isnull("rejected")).alias("delivery_count"),
                F.count("rejected").alias("update_count"),
                F.count_if("rejected").alias("rejected_count"),
                F.count_if(F.col("delisted") & ~F.col("rejected")).alias(
                    "delisted_count"
                ),
                F.count_if("late").alias("late_count"),
            )
        )
