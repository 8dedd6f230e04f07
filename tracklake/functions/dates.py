"""Lenient date and time parsing, as native column expressions.

Raw playlist bodies carry release dates at year, month or day precision and
item times in ISO 8601.  Each parser gates the text with an anchored pattern
first, so inputs that Spark's cast would accept loosely ("0000",
"2024-11-01 junk", a bare time) become null, then casts with ``try_cast`` so
impossible calendar dates become null instead of failing the job.  Years must
lie in 1678-2261, the range a nanosecond timestamp can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR = 1678
MAX_YEAR = 2261

YEAR_RE = r"^[0-9]{4}\z"
YEAR_MONTH_RE = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
DAY_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# YYYY-MM-DDTHH:MM:SS, optional fraction, then Z or a numeric offset.
ISO_INSTANT_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)
# Staged song_added: a date, optionally followed by a time and an offset.
STAGED_DATETIME_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def _year_ok(text: Column) -> Column:
    year = F.substring(text, 1, 4).try_cast("int")
    return year.between(MIN_YEAR, MAX_YEAR)


def parse_release_date(text: Column) -> Column:
    """Release date text of year, month or day precision -> date, else null."""
    return (
        F.when(~_year_ok(text), F.lit(None).cast("date"))
        .when(text.rlike(YEAR_RE), F.concat(text, F.lit("-01-01")).try_cast("date"))
        .when(text.rlike(YEAR_MONTH_RE), F.concat(text, F.lit("-01")).try_cast("date"))
        .when(text.rlike(DAY_RE), text.try_cast("date"))
    )


def parse_added_at(text: Column) -> Column:
    """Item added time -> UTC timestamp: ISO instant, bare year or bare date."""
    return (
        F.when(~_year_ok(text), F.lit(None).cast("timestamp"))
        .when(text.rlike(ISO_INSTANT_RE), text.try_cast("timestamp"))
        .when(text.rlike(YEAR_RE),
              F.concat(text, F.lit("-01-01T00:00:00Z")).try_cast("timestamp"))
        .when(text.rlike(DAY_RE),
              F.when(text.try_cast("date").isNotNull(),
                     F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp")))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def staged_datetime_ok(text: Column) -> Column:
    """True when staged ``song_added`` text is a date with optional time and offset."""
    return text.rlike(STAGED_DATETIME_RE) & F.substring(text, 1, 10).try_cast("date").isNotNull() \
        & _staged_instant(text).isNotNull()


def _staged_instant(text: Column) -> Column:
    # A date alone is midnight UTC; a time without an offset is read as UTC.
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z") & (F.length(text) > 10)
    iso = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ", "$1T")
    return (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(has_zone, iso.try_cast("timestamp"))
        .otherwise(F.concat(iso, F.lit("Z")).try_cast("timestamp"))
    )


def staged_date(text: Column) -> Column:
    """UTC date of staged ``song_added`` text, null when it does not parse."""
    return F.when(staged_datetime_ok(text), utc_date(_staged_instant(text)))


def strict_date_ok(text: Column) -> Column:
    """True when text is a real calendar date written YYYY-MM-DD."""
    return text.rlike(DAY_RE) & text.try_cast("date").isNotNull()


def weekday_name(d: Column) -> Column:
    """English weekday name of a date, capitalised (Sunday ... Saturday)."""
    return F.date_format(d, "EEEE")
