"""Column names, schemas and thresholds for cleaning and validating films."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a crawled record, in file order. Only the summary is optional.
RAW_COLUMNS = (
    "movie_id",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
)
REQUIRED_COLUMNS = RAW_COLUMNS[:-1]

# Column in which the CSV reader stores the raw text of a record with too few or too many fields.
CORRUPT_RECORD = "_corrupt_record"

# Fill values for missing text, applied during cleaning.
UNKNOWN = "Unknown"
TEXT_FILLS = {
    "genres": UNKNOWN,
    "countries": UNKNOWN,
    "directors": UNKNOWN,
    "summary": "",
}

# Inclusive bounds of plausible values.
YEAR_RANGE = (1900, 2026)
SCORE_RANGE = (0, 10)
VOTES_RANGE = (0, 2**31 - 1)
VALUE_RANGES = {
    "year": YEAR_RANGE,
    "rating_score": SCORE_RANGE,
    "rating_count": VOTES_RANGE,
}

# Minimum vote count for a score to be trusted.
MIN_VOTES = 100

# Minimum scores for a film to be classified as acclaimed, high-rated or medium-rated.
ACCLAIMED_SCORE = 8.5
HIGH_SCORE = 8.0
MEDIUM_SCORE = 6.0


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema with a nullable string field for each column."""
    return StructType([StructField(name, StringType()) for name in columns])


RAW_SCHEMA = text_schema(RAW_COLUMNS)
PACKED_FILE_SCHEMA = text_schema(["file_name", "content"])
LINE_SCHEMA = StructType(
    [StructField("line_id", LongType()), *text_schema(["file_name", "line_text"])]
)
PLOT_SCHEMA = StructType(
    [StructField("plot_id", LongType()), *text_schema(["movie_id", "plot"])]
)
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("crawled_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("delisted", BooleanType()),
        *RAW_SCHEMA,
    ]
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
