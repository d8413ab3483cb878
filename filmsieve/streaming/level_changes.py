"""A change log of film rating levels, corrected for late-arriving updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmsieve.functions.labels import has_trusted_rating, rating_level
from filmsieve.operators.ordered import first_per_group, apply_partitioned_window
from filmsieve.operators.skew import size_aware_join
from filmsieve.operators.updates import filter_accepted_deliveries, newest_first
from filmsieve.streaming.live import LiveTable, with_batch_id, upsert_table

# Partition each film's history into slices of this length so that no task has to sort all of it.
_SLICE_SECONDS = 3600


class LevelChanges(LiveTable):
    """Updates with a valid rating whose level differs from that of the film's previous update.

    The underlying table stores every validly rated update with its previous level. Each batch
    merges its updates into the film histories and upserts only new or changed rows. A level change
    invalidated by a late update is therefore corrected, or retracted if the levels now match.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.verdicts = upsert_table(
            spark, f"{output}/verdicts", ["update_id"], "movie_id"
        )

    def read(self) -> DataFrame:
        changes = self.verdicts.read().filter(F.col("old_level") != F.col("new_level"))
        return changes.select(
            "update_id",
            "movie_id",
            "crawled_at",
            "old_level",
            "new_level",
            "rating_score",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        rated = filter_accepted_deliveries(stream).filter(
            ~F.col("delisted") & has_trusted_rating()
        )
        level = rating_level("rating_score").alias("new_level")
        updates = rated.select(
            "update_id", "movie_id", "crawled_at", "rating_score", level
        )
        return updates.writeStream.foreachBatch(self._apply)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        # Only stored rows have a batch ID, so they take precedence over duplicate deliveries.
        defaults = {
            "old_level": F.lit(None),
            "batch_id": F.lit(None),
            "settled": F.lit(False),
        }
        combined = updates.withColumns(defaults)
        if batch_id:
            stored = self.verdicts.versions_before(batch_id, updates)
            combined = combined.unionByName(_lookup_stored_updates(stored, updates))
        # Only each film's latest ``settled`` update is needed, to provide the starting level.
        history = first_per_group(
            combined.withColumn(
                "open_id", F.when(~F.col("settled"), F.col("update_id"))
            ),
            ["movie_id", "open_id"],
            [*newest_first(), F.desc_nulls_last("batch_id")],
        )
        lagged = apply_partitioned_window(
            history.withColumnRenamed("old_level", "logged"),
            ["movie_id"],
            ["crawled_at", "update_id"],
            previous={"old_level": "new_level"},
            slice_by=F.floor(F.unix_seconds("crawled_at") / _SLICE_SECONDS),
        )
        needs_upsert = F.isnull("batch_id") | ~F.col("old_level").eqNullSafe(
            F.col("logged")
        )
        upserts = lagged.filter(~F.col("settled") & needs_upsert).select(
            *updates.columns, "old_level"
        )
        self.verdicts.add(batch_id, with_batch_id(upserts, batch_id))


def _lookup_stored_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each updated film's stored rows, marked ``settled`` if older than its new updates."""
    min_crawl_times = updates.groupBy("movie_id").agg(
        F.min("crawled_at").alias("since")
    )
    matched = size_aware_join(
        stored, min_crawl_times, ["movie_id"], spread_by="update_id"
    )
    return matched.withColumn("settled", F.col("crawled_at") < F.col("since")).drop(
        "since"
    )
