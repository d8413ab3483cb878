"""Two strategies for parsing numbers from dirty text. Both return null instead of raising.

*Stripping* parsers remove non-digits before casting. They handle ``1994年`` and
``1,234``, but turn ``1994.0`` into 19940. *Plain* parsers accept only well-formed numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName, as_column

_PADDING = r"[\x00-\x20]*"
_WHOLE_PART = rf"\A{_PADDING}([+-]?[0-9]+)(?:\.[0-9]*)?{_PADDING}\z"
_DECIMAL = rf"\A{_PADDING}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_PADDING}\z"


def _cast_number(text: ColumnOrName, cleaned: Column, data_type: str) -> Column:
    """Cast ``cleaned``, or ``text`` if it is all digits, which skips the regex for most values."""
    numeric_chars = "0123456789." if data_type == "double" else "0123456789"
    is_numeric = F.btrim(text, F.lit(numeric_chars)) == ""
    # A failed try_cast costs a JVM exception, so null out empty strings, the most common failure.
    number = F.when(is_numeric, as_column(text)).otherwise(F.nullif(cleaned, F.lit("")))
    return number.try_cast(data_type)


def parse_int_digits(text: ColumnOrName) -> Column:
    """Parse the text's ASCII digits as an integer; null if there are none or on overflow."""
    return _cast_number(text, F.regexp_replace(text, "[^0-9]", ""), "int")


def parse_decimal_digits(text: ColumnOrName) -> Column:
    """Parse the text's ASCII digits and dots as a double; null if they are not a valid number."""
    return _cast_number(text, F.regexp_replace(text, "[^0-9.]", ""), "double")


def plain_int(text: ColumnOrName) -> Column:
    """Parse the integer part of a well-formed, possibly padded number; null on 32-bit overflow."""
    return _cast_number(text, F.regexp_extract(text, _WHOLE_PART, 1), "int")


def plain_double(text: ColumnOrName) -> Column:
    """Parse a well-formed, finite decimal number, allowing padding and scientific notation."""
    number = _cast_number(text, F.regexp_extract(text, _DECIMAL, 1), "double")
    return F.when(F.abs(number) < float("inf"), number)


STRIPPING_PARSERS = {
    "year": parse_int_digits,
    "rating_score": parse_decimal_digits,
    "rating_count": parse_int_digits,
    "collect_count": parse_int_digits,
}
PLAIN_PARSERS = {
    "year": plain_int,
    "rating_score": plain_double,
    "rating_count": plain_int,
    "collect_count": plain_int,
}
