"""Rewrite a skewed export as evenly sized CSV files with one record per line."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.functions import as_column
from filmsieve.functions.exact import content_checksum
from filmsieve.sources.csv_files import read_header_columns, read_csv, read_csv_lines
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.workspace import scratch_scope

logger = logging.getLogger(__name__)

REPACKED_DIR = "repacked"
TARGET_FILE_BYTES = 128 * 1024 * 1024

_FILE_COLUMN = "_file"
# monotonically_increasing_id() stores the row number within a partition in its lower bits.
_ROW_NUMBER_BITS = 33
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RepackMismatchError(RuntimeError):
    """Raised when the written files do not match the input records."""


class RepackResult(NamedTuple):
    """The output directory, the record count and the records as read back line by line."""

    folder: str
    record_count: int
    records: DataFrame


def repack_csv(
    spark: SparkSession,
    source: str,
    output: str,
    columns: Sequence[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> RepackResult:
    """Write all records under ``<output>/repacked``, in files of about ``file_bytes``.

    Each line break inside a field becomes a space; nothing else changes. The files are read back
    and reconciled with the input by count and checksum before they replace the previous output.
    """
    columns = columns or read_header_columns(spark, source)
    single_line_cols = [
        F.regexp_replace(as_column(name), r"\r\n?|\n", " ").alias(name)
        for name in columns
    ]
    with scratch_scope():
        records = read_csv(spark, source, columns).select(*single_line_cols)
        count, _, total_bytes = expected = _compute_control_totals(records)
        num_files = max(1, min(count, math.ceil((total_bytes or 0) / file_bytes)))
        with VersionedTableStore(spark, output).attempt(
            REPACKED_DIR, records.schema
        ) as folder:
            _distribute_round_robin(records, num_files).write.csv(
                folder, **_WRITE_OPTIONS
            )
            written = read_csv_lines(spark, folder, columns).drop("file_name")
            if (actual := _compute_control_totals(written)) != expected:
                raise RepackMismatchError(
                    f"records, checksum and bytes are {actual} instead of {expected}"
                )
    logger.info("wrote %d records as %d files to %s", count, num_files, folder)
    return RepackResult(folder, count, written)


def _line_bytes(records: DataFrame) -> Column:
    return (
        F.octet_length(F.array_join(F.array(*map(as_column, records.columns)), ",", ""))
        + 1
    )


def _compute_control_totals(records: DataFrame) -> tuple:
    return tuple(
        records.agg(
            F.count("*"), content_checksum(), F.sum(_line_bytes(records))
        ).first()
    )


def _distribute_round_robin(records: DataFrame, files: int) -> DataFrame:
    """Sort each partition by record size, then repartition round-robin to balance file sizes."""
    row_index = (
        F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS + F.spark_partition_id()
    )
    sorted_by_size = records.sortWithinPartitions(F.desc(_line_bytes(records)))
    assigned = sorted_by_size.withColumn(_FILE_COLUMN, (row_index % files).cast("int"))
    return assigned.repartitionById(files, _FILE_COLUMN).drop(_FILE_COLUMN)
