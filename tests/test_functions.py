"""Column functions: lenient dates, strict casts and CSV field splitting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tracklake.functions import (
    int_ok,
    parse_added_at,
    parse_release_date,
    staged_date,
)


def _map(spark, fn, values, ddl="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_release_dates(spark):
    got = _map(spark, parse_release_date,
               ["1999", "1999-07", "1999-07-04", "0000", "2024-02-30", "junk", "", None,
                "1999-13", " 1999", "2024-11-01 junk", "1677", "2262-01-01", "2261-12-31"])
    assert got == [dt.date(1999, 1, 1), dt.date(1999, 7, 1), dt.date(1999, 7, 4), None, None,
                   None, None, None, None, None, None, None, None, dt.date(2261, 12, 31)]


def test_added_at(spark):
    got = _map(spark, parse_added_at,
               ["2026-01-28T03:18:59Z", "1970-01-01T00:00:00Z", "2026-01-28T03:18:59.5+01:00",
                "2024", "2024-03-05", "12:30", "2023-02-30T00:00:00Z", None, "2024-03-05 10:00:00"])
    assert got[0] == dt.datetime(2026, 1, 28, 3, 18, 59)
    assert got[1] == dt.datetime(1970, 1, 1)
    assert got[2] == dt.datetime(2026, 1, 28, 2, 18, 59, 500000)
    assert got[3] == dt.datetime(2024, 1, 1)
    assert got[4] == dt.datetime(2024, 3, 5)
    assert got[5:] == [None, None, None, None]


def test_staged_song_added(spark):
    got = _map(spark, staged_date,
               ["2025-08-24 04:00:00+00:00", "2025-08-24", "2025-08-24 01:00:00+05:00",
                "2025-08-24T23:30:00-02:00", "3:05", "2025-02-30"])
    assert got == [dt.date(2025, 8, 24), dt.date(2025, 8, 24), dt.date(2025, 8, 23),
                   dt.date(2025, 8, 25), None, None]


def test_int_ok(spark):
    got = _map(spark, int_ok, ["42", "+7", "-3", "n/a", "3:05", "2147483648", "", "007"])
    assert got == [True, True, True, False, False, False, False, True]


def test_dates_reject_a_trailing_line_feed(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "t string")
    assert [r[0] is None for r in df.select(parse_release_date(F.col("t"))).collect()] == [True, False]
