"""Readers for catalogue CSV files with a header row. All columns are read as strings.

Short records are padded with nulls, long ones are truncated, and empty fields are null. ``columns``
names the fields by position; by default, names come from the header, which must match across files.

Spark's CSV parser is not used: it merges records in files that mix LF and CRLF, fails beyond a
fixed number of fields, and reads a file with quoted line breaks in a single task.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.operators.barriers import with_computed
from filmsieve.schema import CORRUPT_RECORD
from filmsieve.sources.csv_records import (
    POSITION_COLUMNS,
    is_complete_record,
    with_line_locations,
    build_fragments,
    assemble_records,
)
from filmsieve.sources.csv_syntax import split_raw_fields, field_value
from filmsieve.sources.listing import file_name
from filmsieve.sources.tables import FILES_PER_BATCH, file_stream_reader
from filmsieve.workspace import materialize

_UNRESOLVED_FRAGMENT = "_loose_piece"


def read_header_columns(
    spark: SparkSession, path: str, must_agree: bool = True
) -> list[str]:
    """Return the column names of the most common header. By default, raise if headers differ."""
    first_lines = (
        with_line_locations(spark.read.text(path, lineSep="\n"))
        .filter(F.col("block") == 0)
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file", "file_name")
        .agg(F.min_by("text", "position").alias("text"))
    )
    headers = (
        first_lines.withColumn(
            "names", F.transform(split_raw_fields(_strip_line_ending()), field_value)
        )
        .groupBy("names")
        .agg(F.count("*").alias("files"), F.min("file_name").alias("example"))
        .orderBy(F.desc("files"), "example")
        .take(2)
    )
    if not headers:
        raise ValueError(f"no file at {path} has a header")
    most_common, *others = headers
    if others and must_agree:
        raise ValueError(
            f"the header of {others[0]['example']} differs from that of {most_common['example']};"
            " load such files as an archive, which matches columns by name"
        )
    names = most_common["names"]
    return [
        name if name and name not in names[:i] else f"_c{i}"
        for i, name in enumerate(names)
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read one row per record, with ``file_name`` first. Quoted fields may contain line breaks.

    Files of any size are read once, in parallel blocks, into a scratch table. With ``strict``, the
    raw text of a record with too few or too many fields is also stored in ``CORRUPT_RECORD``.
    """
    lines = with_line_locations(spark.read.text(path, lineSep="\n"))
    return parse_records(lines, columns or read_header_columns(spark, path), strict)


def read_csv_lines(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one row per non-blank line, with ``file_name`` first.

    This is faster than ``read_csv`` because it materializes nothing and runs no Python UDFs, but a
    quoted line break splits its record in two.
    """
    columns = columns or read_header_columns(spark, path)
    # No line contains this separator, so the reader only drops headers and blank lines.
    lines = spark.read.csv(
        path, "text string", sep="\n", quote="", header=True, lineSep="\n"
    )
    fields_df = _with_fields(lines.withColumn("file_name", file_name()))
    return fields_df.select("file_name", *_named_fields(columns, strict=False))


def stream_csv(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of files arriving in ``folder``; parse each batch with ``parse_records``."""
    return with_line_locations(
        file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


def parse_records(
    lines: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse the ``with_line_locations`` output of complete files into rows, as in ``read_csv``."""
    fields = _named_fields(columns, strict)
    unresolved_col = F.when(
        ~is_complete_record(), F.struct(*POSITION_COLUMNS, "text")
    ).alias(_UNRESOLVED_FRAGMENT)
    fragments = _with_fields(
        build_fragments(lines).filter(~(is_complete_record() & _is_empty_line()))
    )
    staged = materialize(
        fragments.select("file_name", *fields, unresolved_col), "records"
    )
    records = staged.filter(F.isnull(_UNRESOLVED_FRAGMENT)).drop(_UNRESOLVED_FRAGMENT)
    unresolved = staged.filter(F.isnotnull(_UNRESOLVED_FRAGMENT)).select(
        "file_name", f"{_UNRESOLVED_FRAGMENT}.*"
    )
    if unresolved.isEmpty():
        return staged.drop(_UNRESOLVED_FRAGMENT)
    boundary_records = _with_fields(
        assemble_records(unresolved).filter(~_is_empty_line())
    )
    return records.union(
        materialize(boundary_records.select("file_name", *fields), "records")
    )


def _is_empty_line() -> Column:
    return F.col("text").isin("", "\r")


def _strip_line_ending() -> Column:
    """Strip the CR of a CRLF from ``text``. A quoted CR is safe: its closing quote follows it."""
    return F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")


def _with_fields(records: DataFrame) -> DataFrame:
    return with_computed(records, "fields", split_raw_fields(_strip_line_ending()))


def _named_fields(columns: Sequence[str], strict: bool) -> list[Column]:
    fields = [_field(position).alias(name) for position, name in enumerate(columns)]
    corrupt_record = F.when(F.size("fields") != len(columns), _strip_line_ending())
    return [*fields, corrupt_record.alias(CORRUPT_RECORD)] if strict else fields


@cache
def _field(position: int) -> Column:
    return field_value(F.get("fields", position))
