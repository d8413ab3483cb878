"""Base classes and helpers for streaming tables: query startup, resumption and batch upserts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmsieve.operators.ordered import first_per_group
from filmsieve.session import default_settings
from filmsieve.sources.stored import MergeOnReadTable

# State grows with the number of updates or words, so it is kept on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Column metadata key that Spark sets on a stream's watermarked event-time column.
_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's storage label, zero-padded so that labels sort in batch order."""
    return f"batch-{batch_id:010d}"


def deduplicate_updates(deliveries: DataFrame) -> DataFrame:
    """Drop duplicate deliveries from a stream, regardless of how late they arrive.

    Deduplication state is retained indefinitely. A watermark would bound that state, but it would
    also drop new updates that arrive late, so watermarked streams are rejected.
    """
    if any(_WATERMARK_METADATA_KEY in field.metadata for field in deliveries.schema):
        raise ValueError(
            "a watermark would silently drop late updates; pass a stream without one"
        )
    return deliveries.dropDuplicates(["update_id", "received_at"])


def upsert_table(
    spark: SparkSession, root: str, keys: Sequence[str], lookup_key: str | None = None
) -> MergeOnReadTable:
    """Return a table of ``with_batch_id`` rows that keeps the latest batch's row for each key."""
    get_latest = partial(first_per_group, keys=keys, order=[F.desc("batch_id")])
    return MergeOnReadTable(spark, root, keys, get_latest, lookup_key)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that produced the rows."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("long"))


class LiveTable(ABC):
    """A table stored under ``output`` and kept up to date by a streaming query."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed batch. Safe to call while the stream runs."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        with default_settings(stream.sparkSession, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class LiveAggregate(LiveTable):
    """A streaming aggregation that upserts only the groups changed by each micro-batch."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = upsert_table(spark, f"{output}/table", self.keys)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of ``keys``."""

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_id, with_batch_id(batch_df, batch_id))
