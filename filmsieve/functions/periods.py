"""UTC time buckets and lateness checks, using epoch time to ignore the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_micros(instant: ColumnOrName, duration: timedelta) -> Column:
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(_to_micros(duration)))


def period_start(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window of ``duration`` that contains ``instant``."""
    return F.timestamp_micros(_floor_micros(instant, duration))


def week_start(instant: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``instant``."""
    one_day = timedelta(days=1)
    day = F.call_function(
        "div", _floor_micros(instant, one_day), F.lit(_to_micros(one_day))
    )
    return F.date_from_unix_date(
        (day - F.pmod(day + _EPOCH_WEEKDAY, F.lit(7))).cast("int")
    )


def is_late(max_delay: timedelta) -> Column:
    """Check whether an update arrived more than ``max_delay`` after its crawl; never null."""
    delay = F.unix_micros("received_at") - F.unix_micros("crawled_at")
    return F.coalesce(delay > _to_micros(max_delay), F.lit(False))
