"""Pre-run input audit: the size, record count and structural errors of each CSV file.

``short_records`` and ``long_records`` have too few or too many fields, ``multiline_records`` would
be split by a line-by-line read, and ``keyless_records`` have an empty first field. A record can
count towards several error types. Files without records are reported with zero counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.functions import as_column
from filmsieve.operators.barriers import with_computed
from filmsieve.schema import CORRUPT_RECORD, RAW_COLUMNS
from filmsieve.sources.csv_files import read_header_columns, read_csv
from filmsieve.sources.csv_syntax import split_raw_fields, field_value
from filmsieve.sources.listing import list_files
from filmsieve.sources.packed import split_records


def _error_counts(
    field_count_diff: Column, fields: Column, key: Column
) -> list[Column]:
    """Build the audit aggregates; ``field_count_diff`` is null for a file with no records."""
    return [
        F.count(field_count_diff).alias("record_count"),
        F.count_if(field_count_diff < 0).alias("short_records"),
        F.count_if(field_count_diff > 0).alias("long_records"),
        F.count_if(F.array_join(fields, "").contains("\n")).alias("multiline_records"),
        F.count_if(field_count_diff.isNotNull() & key.isNull()).alias(
            "keyless_records"
        ),
    ]


def audit_packed(files: DataFrame, num_fields: int = len(RAW_COLUMNS)) -> DataFrame:
    """Audit a packed table of files whose records should have ``num_fields`` fields."""
    files_with_size = with_computed(
        files, "byte_size", F.octet_length("content").cast("long")
    )
    records = files_with_size.withColumn(
        "record", F.explode_outer(split_records("content"))
    )
    counts = _error_counts(
        F.array_size("fields") - num_fields,
        F.slice("fields", 1, num_fields),
        field_value(F.get("fields", 0)),
    )
    fields_df = records.withColumn("fields", split_raw_fields("record"))
    return fields_df.groupBy("file_name", "byte_size").agg(*counts)


def audit_folder(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Audit a folder of files of any size, with the same reader that loads them."""
    columns = columns or read_header_columns(spark, path, must_agree=False)
    fields = [as_column(name) for name in columns]
    field_count_diff = F.coalesce(
        F.array_size(split_raw_fields(CORRUPT_RECORD)) - len(columns), F.lit(0)
    )
    counts = (
        read_csv(spark, path, columns, strict=True)
        .groupBy("file_name")
        .agg(*_error_counts(field_count_diff, F.array(*fields), fields[0]))
    )
    return list_files(spark, path).join(counts, "file_name", "left").fillna(0)
