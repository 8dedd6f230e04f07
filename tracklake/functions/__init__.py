"""Column expressions shared by the jobs: parsing, casting and CSV text."""

from tracklake.functions.casting import int_ok, last_path_segment, strict_int
from tracklake.functions.dates import (
    parse_added_at,
    parse_release_date,
    staged_date,
    staged_datetime_ok,
    strict_date_ok,
    utc_date,
    weekday_name,
)

__all__ = [
    "int_ok", "last_path_segment", "parse_added_at", "parse_release_date",
     "staged_date", "staged_datetime_ok", "strict_date_ok",
    "strict_int", "utc_date", "weekday_name",
]
