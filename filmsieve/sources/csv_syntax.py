"""Regular expressions and column expressions for the catalogue's CSV dialect.

A field may be enclosed in double quotes, with embedded quotes escaped by doubling. A quote anywhere
else is a literal character. Possessive quantifiers prevent stack overflows in Java's regex engine
on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName

QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"

FIELD = rf'(?:"{QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
RECORD = rf"{FIELD}(?:,{FIELD})*+"
ENDS_IN_OPEN_QUOTES = rf'\A(?:{FIELD},)*+"{QUOTED_TEXT}\z'
BYTE_ORDER_MARK = r"\x{feff}"


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes. The number of fields is unlimited."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    quoted_text = F.regexp_extract(field, rf'\A"({QUOTED_TEXT})', 1)
    value = F.when(
        field.startswith('"'), F.replace(quoted_text, F.lit('""'), F.lit('"'))
    )
    return F.when(~field.isin("", '"', '""'), value.otherwise(field))
