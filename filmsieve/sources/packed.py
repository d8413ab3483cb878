"""CSV files packed into a table, one row per file with its ``file_name`` and ``content``.

This is the preferred format for large numbers of small exports. The header and records share a
row, so each file can be parsed using its own header without a join or a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column
from filmsieve.operators.entries import explode_non_null
from filmsieve.schema import REQUIRED_COLUMNS
from filmsieve.sources.csv_syntax import (
    BYTE_ORDER_MARK,
    RECORD,
    split_raw_fields,
    field_value,
)
from filmsieve.sources.listing import file_name, list_files

# Columns that older exports may have in addition to the required ones.
OPTIONAL_COLUMNS = ("summary", "original_title", "runtime")
MAX_PACKED_BYTES = 256 * 1024 * 1024


def pack_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of small text files as a packed table; raise if one is too large for a row."""
    listing = list_files(spark, path)
    if oversized := listing.filter(F.col("byte_size") > MAX_PACKED_BYTES).first():
        raise ValueError(
            f"{oversized['file_name']} is too large to pack; repack it as smaller files"
        )
    contents = spark.read.text(path, wholetext=True)
    empty_files = listing.filter(F.col("byte_size") == 0)
    return contents.select(
        file_name().alias("file_name"), F.col("value").alias("content")
    ).union(empty_files.select("file_name", F.lit("")))


def split_records(content: ColumnOrName) -> Column:
    """Split file content into raw records, dropping the header, line endings and empty lines."""
    pattern = rf"(?:\A{BYTE_ORDER_MARK})?+({RECORD})(?:\r?\n|\z)"
    records = F.regexp_extract_all(content, F.lit(pattern), 1)
    return F.array_remove(F.slice(records, 2, F.octet_length(content)), "")


def _with_header(files: DataFrame, required: Sequence[str]) -> DataFrame:
    header_line = F.regexp_extract("content", rf"\A{BYTE_ORDER_MARK}?+({RECORD})", 1)
    header_df = files.withColumn(
        "header", F.transform(split_raw_fields(header_line), field_value)
    )
    return header_df.withColumn(
        "missing_columns", F.array_except(F.lit(list(required)), "header")
    )


def refused_files(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the files ``parse_records_by_header`` rejects, with their missing required columns."""
    rejected = _with_header(files, required).filter(F.size("missing_columns") > 0)
    return rejected.select("file_name", "missing_columns")


def parse_records_by_header(
    files: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Parse each file whose header contains all ``required`` columns, matching columns by name.

    Missing ``optional`` columns are null. For duplicate column names, the first occurrence is used.
    """
    columns = [*required, *optional]
    indices = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in columns]
    )
    accepted = _with_header(files, required).filter(F.size("missing_columns") == 0)
    records = explode_non_null(
        accepted.withColumn("places", indices), split_records("content"), "record"
    )
    raw_cols = [
        F.get("fields", F.col("places")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    raw_df = records.withColumn("fields", split_raw_fields("record")).select(
        "file_name", *raw_cols
    )
    return raw_df.withColumns({name: field_value(as_column(name)) for name in columns})
