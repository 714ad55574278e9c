"""Calendar keys and attributes, and age banding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """yyyymmdd as an int, computed rather than looked up; NULL for a NULL date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Year, quarter, month, full English month name, ISO week, day and weekend flag.

    The week is the ISO-8601 week number while the year stays the calendar
    year, so 2024-12-30 is year 2024, week 1.
    """
    return {
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d).cast("smallint"),
        "day_of_month": F.dayofmonth(d).cast("smallint"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def age_band(age: Column) -> Column:
    """Decade label 'lo-hi' with lo the largest multiple of 10 not above the age; NULL gives 'unknown'."""
    a = age.cast("int")
    lo = a - F.pmod(a, F.lit(10))
    return F.when(a.isNull(), F.lit("unknown")).otherwise(
        F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))
    )


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def epoch_seconds(ts: Column) -> Column:
    """Whole and fractional seconds since the epoch as a double."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
