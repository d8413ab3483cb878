"""Ingestion jobs that quarantine rejected input so that it can be inspected and repaired."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.operators.audits import find_rejected_rows
from filmsieve.operators.cleaning import drop_corrupt_records
from filmsieve.schema import CORRUPT_RECORD
from filmsieve.sources.csv_files import read_csv
from filmsieve.sources.packed import parse_records_by_header, refused_files
from filmsieve.sources.stored import VersionedTableStore

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The accepted records and a stored table of the rejected records or files."""

    records: DataFrame
    set_aside: DataFrame


def load_strictly(
    spark: SparkSession, source: str, output: str, columns: Sequence[str] | None = None
) -> LoadResult:
    """Load CSV records with the expected field count and quarantine the raw text of the rest.

    Writes ``<output>/records`` in a single pass, partitioned by status (``sound`` or ``corrupt``).
    """
    status = F.when(F.isnull(CORRUPT_RECORD), "sound").otherwise("corrupt")
    with_status = read_csv(spark, source, columns, strict=True).withColumn(
        "status", status
    )
    stored = VersionedTableStore(spark, output).publish(
        "records", with_status, partition_by=["status"]
    )
    valid, corrupt = (
        stored.filter(F.col("status") == value).drop("status")
        for value in ("sound", "corrupt")
    )
    quarantine = corrupt.select("file_name", F.col(CORRUPT_RECORD).alias("record_text"))
    return LoadResult(drop_corrupt_records(valid), quarantine)


def load_archive(files: DataFrame, output: str) -> LoadResult:
    """Parse each archived export by its header; list rejected files in ``<output>/refused_files``."""
    rejected = VersionedTableStore(files.sparkSession, output).publish(
        "refused_files", refused_files(files)
    )
    logger.info(
        "files that lack required columns are listed in %s/refused_files", output
    )
    return LoadResult(parse_records_by_header(files), rejected)


def quarantine_rejects(raw: DataFrame, output: str) -> DataFrame:
    """Write the records rejected by cleaning to ``<output>/quarantine``, partitioned by reason."""
    store = VersionedTableStore(raw.sparkSession, output)
    return store.publish("quarantine", find_rejected_rows(raw), partition_by=["reason"])
