"""Date expressions that are independent of the session's time zone and time parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.functions.text import matches

SHORT_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
SECONDS_PER_DAY = 86_400


def parse_short_date(text: Column) -> Column:
    """Parse ``M/d/yy`` as a date in 20yy. Return null for other formats and invalid dates."""
    iso_date = F.regexp_replace(text, SHORT_DATE_PATTERN, "20$3-$1-$2")
    return F.when(matches(text, SHORT_DATE_PATTERN), iso_date.try_cast("date"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")
