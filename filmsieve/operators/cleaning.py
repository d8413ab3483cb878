"""Clean crawled text records into one typed row per film.

The individual steps work on any DataFrame. ``clean_movies`` runs the full pipeline, and
``filter_valid_raw_records`` is a lightweight alternative that does not repair values.

Nearly every query plan starts here and each column operation is a round trip to the JVM, so static
expressions are built once and cached.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column, quoted
from filmsieve.functions.labels import decade, has_trusted_rating, rating_level
from filmsieve.functions.lists import (
    count_countries,
    normalize_directors,
    split_directors,
    split_genres,
)
from filmsieve.functions.numbers import PLAIN_PARSERS, STRIPPING_PARSERS
from filmsieve.operators.barriers import filter_computed
from filmsieve.operators.distributions import lower_median
from filmsieve.operators.ordered import first_per_group
from filmsieve.schema import (
    CORRUPT_RECORD,
    MIN_VOTES,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_FILLS,
    VALUE_RANGES,
    YEAR_RANGE,
    require_columns,
)

Ranges = Mapping[str, tuple[float, float]]

# Maps each derived feature to its source column and transformation.
DERIVED_FEATURES = {
    "genres_array": ("genres", split_genres),
    "genres_count": ("genres", lambda genres: F.size(split_genres(genres))),
    "countries_count": ("countries", count_countries),
    "rating_level": ("rating_score", rating_level),
    "decade": ("year", decade),
}


def clean_movies(
    raw_df: DataFrame,
    columns: Sequence[str] = (),
    missing_year: Column | int | None = None,
) -> DataFrame:
    """Return one typed row per film, with five derived features. Extra columns pass through.

    Parses numbers, fills missing values, drops unrated and out-of-range records, and deduplicates
    by keeping each film's record with the most votes. Missing years are filled with
    ``missing_year``, which defaults to the median year.

    Passing ``columns`` gives the same rows as selecting them afterwards, but prunes long text
    columns from the scan and the shuffle, where Spark would otherwise keep them as tie-breakers.
    """
    return _select(
        _build_clean_movies(_parse_and_fill(raw_df, missing_year), columns), columns
    )


def filter_valid_movies(movies_df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Keep films with a trusted rating: a positive score and at least ``min_votes`` votes."""
    return movies_df.filter(has_trusted_rating(min_votes))


def clean_valid_movies(
    raw_df: DataFrame, columns: Sequence[str] = (), min_votes: int = MIN_VOTES
) -> DataFrame:
    """Apply ``clean_movies`` and ``filter_valid_movies`` without shuffling low-vote records.

    Deduplication keeps the record with the most votes, so a record below ``min_votes`` could only
    be kept for a film that is invalid anyway.
    """
    prefiltered_df = _parse_and_fill(raw_df).filter(F.col("rating_count") >= min_votes)
    films_df = _build_clean_movies(
        prefiltered_df, [*columns, "rating_score"] if columns else []
    )
    return _select(filter_valid_movies(films_df, min_votes), columns)


def filter_valid_raw_records(
    raw_df: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Keep records with a key, numeric year and trusted rating. Duplicates and outliers remain."""
    typed_df = cast_lenient(require_key(raw_df))
    return filter_computed(
        typed_df, has_trusted_rating(min_votes) & F.isnotnull("year")
    )


def drop_corrupt_records(df: DataFrame, corrupt_col: str = CORRUPT_RECORD) -> DataFrame:
    """Drop records flagged as corrupt by a strict read. No-op if ``corrupt_col`` is absent."""
    if corrupt_col not in df.columns:
        return df
    return df.filter(F.isnull(corrupt_col)).drop(corrupt_col)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop the rows that are null in every column."""
    return df.dropna(how="all")


def require_key(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """Drop the rows with a null key. Blank keys are kept."""
    return df.filter(F.isnotnull(key))


def parse_numbers(raw_df: DataFrame) -> DataFrame:
    """Parse the four noisy numeric columns by stripping non-numeric characters."""
    return raw_df.withColumns(
        {name: _parse_number_column(name) for name in STRIPPING_PARSERS}
    )


def cast_lenient(
    raw_df: DataFrame, columns: Sequence[str] = ("year", "rating_score", "rating_count")
) -> DataFrame:
    """Cast numeric columns without stripping characters. Unparseable values become null."""
    return raw_df.withColumns({name: PLAIN_PARSERS[name](name) for name in columns})


def parse_movies(raw_df: DataFrame) -> DataFrame:
    """Parse numbers in non-corrupt keyed records, without imputing, validating or deduplicating."""
    require_columns(raw_df, REQUIRED_COLUMNS)
    return parse_numbers(require_key(drop_corrupt_records(raw_df)))


def fill_constants(
    df: DataFrame, defaults: Mapping[str, str] = TEXT_FILLS
) -> DataFrame:
    """Fill nulls with a constant per column, skipping columns that are not in the DataFrame."""
    fill_values = {
        quoted(name): value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values)


def impute_median(
    df: DataFrame, column: str = "year", accuracy: int | None = None
) -> DataFrame:
    """Fill nulls with the column's lower median. An all-null column is left unchanged."""
    median = lower_median(df, column, accuracy=accuracy).scalar()
    return df.withColumn(column, F.coalesce(column, median))


def clamped_median_year(parsed_df: DataFrame) -> DataFrame:
    """Return one row with the lower ``median`` year, clamped to one year outside ``YEAR_RANGE``.

    This is sufficient for callers that drop out-of-range years anyway, and clamping bounds the
    aggregation state to one counter per valid year.
    """
    low, high = YEAR_RANGE
    clamp_sql = (
        f"if(year < {low}, {low - 1}, if(year > {high}, {high + 1}, year)) AS year"
    )
    median_sql = "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY year)) AS median"
    return parsed_df.selectExpr(clamp_sql).selectExpr(median_sql)


def median_year(parsed_df: DataFrame) -> int | None:
    """Return the lower median of the non-null years, which is used to impute missing years."""
    low, high = YEAR_RANGE
    median = clamped_median_year(parsed_df).first()["median"]
    if median is None or low <= median <= high:
        return median
    return lower_median(parsed_df, "year").first()["median"]


def fill_missing(parsed_df: DataFrame, year: Column | int | None) -> DataFrame:
    """Fill missing lists and summaries with constants, and missing years with ``year``."""
    return fill_constants(parsed_df).withColumn("year", F.coalesce("year", F.lit(year)))


def drop_unrated(df: DataFrame) -> DataFrame:
    """Drop the rows that have neither a score nor a vote count."""
    return filter_computed(df, _is_rated())


def filter_ranges(df: DataFrame, ranges: Ranges = VALUE_RANGES) -> DataFrame:
    """Keep the rows whose values are null or within their column's inclusive bounds."""
    checks = (_in_range(name, *bounds) for name, bounds in ranges.items())
    return filter_computed(df, reduce(and_, checks, F.lit(True)))


@cache
def value_fault() -> Column:
    """Return the reason ``drop_unrated`` or ``filter_ranges`` rejects a parsed row, or null."""
    return (
        F.when(~_is_rated(), "no_rating")
        .when(~_in_range("year", *YEAR_RANGE), "year_range")
        .when(~_in_range("rating_score", *VALUE_RANGES["rating_score"]), "score_range")
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep one row per key: the first in ``order``, or an arbitrary one if no order is given."""
    return first_per_group(df, keys, order) if order else df.dropDuplicates(list(keys))


def dedup_order(columns: Sequence[str]) -> list[Column]:
    """Return the deduplication order: most votes, then the other columns ascending, nulls last."""
    return [
        F.desc_nulls_last("rating_count"),
        *map(_ascending, _tie_breaker_columns(columns)),
    ]


def add_features(df: DataFrame) -> DataFrame:
    """Add each feature in ``DERIVED_FEATURES`` whose source column is present."""
    return df.withColumns(
        {
            name: _derive_feature(name)
            for name, (source, _) in DERIVED_FEATURES.items()
            if source in df.columns
        }
    )


def with_director_list(movies_df: DataFrame) -> DataFrame:
    """Add the slash-delimited ``directors_clean`` and its split form, ``directors_array``."""
    return movies_df.withColumns(
        {
            "directors_clean": normalize_directors("directors"),
            "directors_array": split_directors("directors"),
        }
    )


def _parse_and_fill(
    raw_df: DataFrame, missing_year: Column | int | None = None
) -> DataFrame:
    parsed_df = parse_movies(raw_df)
    year = (
        clamped_median_year(parsed_df).scalar()
        if missing_year is None
        else missing_year
    )
    return fill_missing(parsed_df, year)


def _build_clean_movies(filled_df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    filtered_df = filter_ranges(drop_unrated(filled_df))
    if output_cols:
        filtered_df = filtered_df.drop(
            *_prunable_columns(filled_df.columns, output_cols)
        )
    return add_features(
        dedup_by_key(filtered_df, ["movie_id"], dedup_order(filtered_df.columns))
    )


def _select(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*map(quoted, columns)) if columns else df


def _tie_breaker_columns(columns: Sequence[str]) -> list[str]:
    ordered_cols = [name for name in RAW_COLUMNS if name in columns]
    ordered_cols += [name for name in columns if name not in RAW_COLUMNS]
    return [name for name in ordered_cols if name not in ("movie_id", "rating_count")]


def _prunable_columns(columns: Sequence[str], output_cols: Sequence[str]) -> list[str]:
    """Return the tie-breakers after the last one the output needs; they cannot affect the result."""
    sources = {
        DERIVED_FEATURES[name][0] if name in DERIVED_FEATURES else name
        for name in output_cols
    }
    tie_breakers = _tie_breaker_columns(columns)
    last_needed = max(
        (i for i, name in enumerate(tie_breakers) if name in sources), default=-1
    )
    return tie_breakers[last_needed + 1 :]


@cache
def _parse_number_column(name: str) -> Column:
    return STRIPPING_PARSERS[name](name)


@cache
def _derive_feature(name: str) -> Column:
    source, derive = DERIVED_FEATURES[name]
    return derive(source)


@cache
def _is_rated() -> Column:
    return F.isnotnull("rating_score") | F.isnotnull("rating_count")


@cache
def _in_range(column: str, lowest: float, highest: float) -> Column:
    return F.coalesce(as_column(column).between(lowest, highest), F.lit(True))


@cache
def _ascending(column: str) -> Column:
    return F.asc_nulls_last(quoted(column))
