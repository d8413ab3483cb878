"""Builders for small test inputs. All films, names and texts are synthetic."""

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from filmsieve.operators.cleaning import clean_movies
from filmsieve.schema import RAW_COLUMNS, RAW_SCHEMA, UPDATE_SCHEMA

HEADER = ",".join(RAW_COLUMNS)
# A Monday.
FEED_START = datetime(2026, 3, 2, tzinfo=UTC)

_VALID_RECORD = {
    "title": "Title",
    "year": "2015",
    "rating_score": "7.0",
    "rating_count": "500",
    "collect_count": "900",
    "genres": "drama",
    "countries": "France",
    "directors": "Ada",
    "summary": "a plot",
}


def make_record(movie_id, **overrides) -> dict:
    """Build a raw record from valid defaults and ``overrides``, casting non-nulls to strings."""
    fields = {"movie_id": movie_id, **_VALID_RECORD, **overrides}
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def feed_time(hours: float) -> datetime:
    """Return ``FEED_START`` plus ``hours`` as a naive UTC datetime, matching ``collect_rows``."""
    return (FEED_START + timedelta(hours=hours)).replace(tzinfo=None)


def update(
    update_id, movie_id, crawled, received=None, delisted=False, **overrides
) -> dict:
    """Build an update record. ``crawled`` and ``received`` are hours since ``FEED_START``."""
    return {
        "update_id": update_id,
        "crawled_at": (
            None if crawled is None else FEED_START + timedelta(hours=crawled)
        ),
        "received_at": FEED_START
        + timedelta(hours=crawled if received is None else received),
        "delisted": delisted,
        **make_record(movie_id, **overrides),
    }


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(_to_arrow_table(records, schema))


def make_raw_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(records, RAW_SCHEMA))


def make_cleaned_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return clean_movies(make_raw_df(spark, records))


def make_feed_df(spark: SparkSession, deliveries: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(deliveries, UPDATE_SCHEMA))


def add_parquet_file(folder: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Add a Parquet file to a folder, setting its mtime so that a stream reads it last."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"part-{file_index}.parquet"
    pq.write_table(_to_arrow_table(rows, schema), path)
    os.utime(path, (FEED_START.timestamp() + file_index,) * 2)


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write text files without newline translation and return their folder."""
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)
