"""Date and timestamp parsing of the text formats found in the source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket issue dates: two-digit month and day, four-digit year.
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Permit start and end: 'MM/dd/yyyy hh:mm:ss AM'.
US_DATETIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_date(c) -> Column:
    """'MM/dd/yyyy' text to a date; null when it does not match or names no real day."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))


def us_datetime(c) -> Column:
    """'MM/dd/yyyy hh:mm:ss AM' text to a zone-less timestamp, else null."""
    c = _col(c)
    parsed = F.try_to_timestamp(F.upper(c), F.lit("MM/dd/yyyy hh:mm:ss a"))
    return F.when(c.rlike(US_DATETIME_PATTERN), parsed.cast("timestamp_ntz"))


def iso_date(c) -> Column:
    """'yyyy-MM-dd' text to a date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def at_clock(day, hour, minute) -> Column:
    """A zone-less timestamp on ``day`` at ``hour``:``minute``; null if any is null."""
    day = _col(day)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                hour, minute, F.lit(0))


def fiscal_year_start(year) -> Column:
    """First day of fiscal year N, which runs from July 1 of N - 1 to June 30 of N."""
    return F.make_date(_col(year) - 1, F.lit(7), F.lit(1))
