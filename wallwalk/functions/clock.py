"""Time helpers. Durations are given in seconds and computed in integer microseconds. Dates are always UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wallwalk.functions.numeric import floor_div

US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400 * US_PER_SECOND

# Records with an arrival delay above this threshold are considered late.
MAX_DELAY_S = 60.0


def seconds_to_micros(seconds: float) -> int:
    return round(seconds * US_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), US_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def delay_us() -> Column:
    """Return the delay between a record's event time and its arrival, in microseconds."""
    return F.unix_micros("received_at") - F.unix_micros("ts")
