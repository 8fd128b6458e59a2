"""Time-of-day and weekday expressions.

Rules hold their daily windows as HH:mm:ss text; stays hold timestamps. Both
become integer seconds since midnight, which keeps the matching arithmetic
plain integer comparisons inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict clock time: two digits each, hours 00-23, minutes and seconds 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
SECONDS_PER_DAY = 86400
# A window that ends at 00:00:00 runs to the end of the day for matching.
END_OF_DAY = 86399


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight of an HH:mm:ss text; NULL for any other text."""
    hours = F.regexp_extract(text, CLOCK_PATTERN, 1).cast("int")
    minutes = F.regexp_extract(text, CLOCK_PATTERN, 2).cast("int")
    seconds = F.regexp_extract(text, CLOCK_PATTERN, 3).cast("int")
    return F.when(text.rlike(CLOCK_PATTERN), hours * 3600 + minutes * 60 + seconds)


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a timestamp's wall-clock time."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def week_day(ts: Column) -> Column:
    """Weekday 0 = Sunday to 6 = Saturday."""
    return F.dayofweek(ts) - 1


def day_in_range(day: Column, from_day: Column, to_day: Column) -> Column:
    """True when ``day`` lies in from_day..to_day, wrapping past Saturday."""
    return F.pmod(day - from_day, F.lit(7)) <= F.pmod(to_day - from_day, F.lit(7))
