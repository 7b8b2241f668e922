"""Strict parsing of the feeds' text dates and timestamps, and calendar keys.

Raw feeds carry dates as text and some of it is malformed ('', 'n/a', '2023/05/07',
'20230618', '2023-02-30', ...). A value is a date only when the text is exactly
four, two and two digits joined by hyphens and names a real calendar day; anything
else becomes NULL whatever the session's ANSI setting, so one bad cell never fails
a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions._col import as_column

# Accepted shapes: a day as yyyy-MM-dd, a lead time as 'yyyy-MM-dd HH:mm:ss' (UTC)
# or as 'yyyy-MM-ddTHH:mm:ss.fffZ'.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_ISO_Z_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def parse_date(text: Column | str) -> Column:
    """DATE for exact ``yyyy-MM-dd`` text naming a real day, else NULL.

    Once the shape is checked, a string-to-date cast gives the same answer as a
    strict ``yyyy-MM-dd`` pattern parse at half the cost (it needs no formatter).
    """
    c = as_column(text)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_utc_timestamp(text: Column | str) -> Column:
    """TIMESTAMP (an instant) for the two accepted lead-time shapes, read as UTC.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone.
    """
    c = as_column(text)
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    ).when(
        c.rlike(TIMESTAMP_ISO_Z_TEXT),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def month_key(date: Column | str) -> Column:
    """'yyyy-MM' text of a DATE; NULL stays NULL."""
    return F.date_format(as_column(date), "yyyy-MM")


def date_key(date: Column | str) -> Column:
    """Integer yyyyMMdd of a DATE, computed arithmetically; NULL stays NULL."""
    d = as_column(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start_of_key(key: Column | str) -> Column:
    """First day of the month named by 'yyyy-MM' text."""
    return F.try_to_date(F.concat(as_column(key), F.lit("-01")), "yyyy-MM-dd")
