"""Parsers for the delimited genre, country and director columns.

The ``split_*`` functions preserve order and duplicates; the classic reports count those entries.
The ``distinct_*`` functions return deduplicated names without placeholders, for analyses in which
a film must count once per name.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column
from filmsieve.functions.text import WORD_SEPARATORS
from filmsieve.schema import UNKNOWN

# Delimiter characters for each list column.
GENRE_DELIMITERS = ",/"
COUNTRY_DELIMITERS = ","
DIRECTOR_DELIMITERS = ",/"


def _split_on_delimiters(text: ColumnOrName, delimiters: str) -> Column:
    return F.split(text, f"[{re.escape(delimiters)}]")


def _split_and_trim(text: ColumnOrName, delimiters: str, trim_chars: str) -> Column:
    """Extract the trimmed, non-empty entries in a single pass of generated code."""
    escaped_delimiters = re.escape(delimiters)
    boundary = f"[^{escaped_delimiters}{trim_chars}]"
    return F.regexp_extract_all(
        text, F.lit(f"{boundary}(?:[^{escaped_delimiters}]*{boundary})?"), 0
    )


def _empty_if_unknown(text: ColumnOrName, entries: Column) -> Column:
    return F.when(as_column(text) != UNKNOWN, entries).otherwise(F.array())


def _distinct_names(text: ColumnOrName, delimiters: str) -> Column:
    entries = _split_and_trim(F.coalesce(text, F.lit("")), delimiters, " ")
    return F.array_distinct(F.array_remove(entries, UNKNOWN))


def split_genres(genres: ColumnOrName, delimiters: str = GENRE_DELIMITERS) -> Column:
    """Return trimmed, non-empty genres in order; an empty array for null or exactly ``Unknown``."""
    return _empty_if_unknown(
        genres, _split_and_trim(genres, delimiters, WORD_SEPARATORS)
    )


def split_countries(
    countries: ColumnOrName, delimiters: str = COUNTRY_DELIMITERS
) -> Column:
    """Split without trimming or dropping blanks; an empty array for null or exactly ``Unknown``."""
    return _empty_if_unknown(countries, _split_on_delimiters(countries, delimiters))


def count_countries(
    countries: ColumnOrName, delimiters: str = COUNTRY_DELIMITERS
) -> Column:
    """Count the entries, including empty ones; 0 for null, an empty string or ``Unknown``."""
    entries = split_countries(countries, delimiters)
    return F.when(as_column(countries) != "", F.size(entries)).otherwise(0)


def normalize_directors(directors: ColumnOrName) -> Column:
    """Replace comma delimiters with slashes; null becomes an empty string."""
    return F.replace(F.coalesce(directors, F.lit("")), F.lit(","), F.lit("/"))


def split_directors(
    directors: ColumnOrName, delimiters: str = DIRECTOR_DELIMITERS
) -> Column:
    """Split in order without trimming. Keeps blanks and ``Unknown``, so the array is never empty."""
    return _split_on_delimiters(F.coalesce(directors, F.lit("")), delimiters)


def distinct_genres(genres_array: ColumnOrName = "genres_array") -> Column:
    """Return a film's distinct genres."""
    return F.array_distinct(genres_array)


def distinct_countries(
    countries: ColumnOrName = "countries", delimiters: str = COUNTRY_DELIMITERS
) -> Column:
    """Return a film's distinct countries, trimming spaces and excluding ``Unknown``."""
    return _distinct_names(countries, delimiters)


def distinct_directors(
    directors: ColumnOrName = "directors", delimiters: str = DIRECTOR_DELIMITERS
) -> Column:
    """Return a film's distinct directors, trimming spaces and excluding ``Unknown``."""
    return _distinct_names(directors, delimiters)


def append_total_marker(entries: Column) -> Column:
    """Append a null sentinel meaning "all", so that one aggregation also produces subtotals."""
    return F.concat(entries, F.array(F.lit(None)))


def entries_after(entries: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the entries after the zero-based ``position``."""
    return F.slice(entries, as_column(position) + 2, F.size(entries))
