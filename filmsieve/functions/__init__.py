"""Column expressions using Spark built-ins, independent of ANSI mode and the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark resolves it literally, even with dots."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value
