"""Append-only tables for parsed CSV records and the validated update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmsieve.operators.cleaning import parse_movies
from filmsieve.operators.updates import validate_updates
from filmsieve.schema import RAW_COLUMNS, UPDATE_SCHEMA
from filmsieve.sources.csv_files import parse_records
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.streaming.live import LiveTable, batch_label, deduplicate_updates
from filmsieve.workspace import scratch_scope


class IngestedRecords(LiveTable):
    """Parsed, keyed records from all ingested CSV files. Expects a stream from ``stream_csv``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.batches = VersionedTableStore(spark, f"{output}/table")

    def read(self) -> DataFrame:
        return self.batches.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._append)

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            records = parse_records(lines, RAW_COLUMNS)
            self.batches.publish(batch_label(batch_id), parse_movies(records))


class CleanUpdates(LiveTable):
    """Deduplicated, typed feed updates, each either accepted or quarantined with a reason.

    Rows are appended by Spark's file sink, whose metadata log hides files from uncommitted batches.
    """

    def read(self) -> DataFrame:
        return (
            self._stored()
            .filter(F.col("verdict") == "accepted")
            .select(*UPDATE_SCHEMA.names)
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected updates, each with its ``reason`` and original values in ``raw``."""
        return self._stored().filter(F.col("verdict") == "quarantined").drop("verdict")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = _with_validation_status(stream).writeStream.format("parquet")
        return writer.partitionBy("verdict").option("path", f"{self.output}/table")

    def _stored(self) -> DataFrame:
        # Use an explicit schema, since an empty table has no files to infer one from.
        schema = _with_validation_status(
            self.spark.createDataFrame([], UPDATE_SCHEMA)
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.output}/table")


def _with_validation_status(deliveries: DataFrame) -> DataFrame:
    deduplicated = deduplicate_updates(deliveries).withColumn(
        "raw", F.struct(*RAW_COLUMNS)
    )
    is_rejected = F.isnotnull("reason")
    return validate_updates(deduplicated).withColumns(
        {
            "raw": F.when(is_rejected, F.col("raw")),
            "verdict": F.when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
