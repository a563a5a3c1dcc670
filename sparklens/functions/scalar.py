"""Scalar column expressions.  All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def tenths_to_celsius(tenths: str | Column) -> Column:
    """Readings are stored in tenths of a degree Celsius."""
    return col(tenths) * F.lit(0.1)


def celsius_to_fahrenheit(celsius: str | Column) -> Column:
    """Degrees Celsius to degrees Fahrenheit."""
    return col(celsius) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def money(c: str | Column) -> Column:
    """Money as an exact two-decimal value, so sums do not depend on partitioning."""
    return col(c).cast(MONEY)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, or 0 when the divisor is zero or null."""
    d = col(den)
    return F.when(d.isNotNull() & (d != 0), col(num) / d).otherwise(F.lit(0.0))


def _as_utc_wall_clock(ts: str | Column) -> Column:
    # A TIMESTAMP is an instant; shift it so that the session's calendar functions
    # see the UTC wall clock whatever the session time zone is.
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def utc_year(ts: str | Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(_as_utc_wall_clock(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_as_utc_wall_clock(ts))


def utc_year_range(ts: str | Column, year: int) -> Column:
    """``ts`` falls in calendar ``year`` (UTC), as a range on the raw column.

    Stated as two comparisons with constant instants, the predicate reaches the
    Parquet scan, where row-group statistics can skip whole groups.
    """
    start = _dt.datetime(year, 1, 1, tzinfo=_dt.timezone.utc).timestamp()
    end = _dt.datetime(year + 1, 1, 1, tzinfo=_dt.timezone.utc).timestamp()
    c = col(ts)
    return (c >= F.timestamp_seconds(F.lit(int(start)))) & (c < F.timestamp_seconds(F.lit(int(end))))


def md5_half(key: str | Column) -> Column:
    """True for about half of all keys: the first hex digit of md5(decimal text) is 0-7.

    The split depends only on the key, never on partitioning or row order.
    """
    return F.substring(F.md5(col(key).cast("string")), 1, 1).isin(
        "0", "1", "2", "3", "4", "5", "6", "7"
    )


def simple_lower(c: str | Column) -> Column:
    """Unicode simple lower-case, one character to one character.

    Spark's ``lower`` applies full case mapping, which differs from the simple
    mapping in two places: capital I with dot above becomes two characters, and
    capital sigma becomes final sigma at the end of a word.  Mapping those two
    first leaves the rest to ``lower``.
    """
    return F.lower(F.translate(col(c), "İΣ", "iσ"))


def spend_line(customer_id: str | Column, total: str | Column) -> Column:
    """'<id right-aligned in 12>  <total with thousands separators, 2 decimals>' or 'n/a'."""
    amount = F.coalesce(F.format_number(col(total), 2), F.lit("n/a"))
    return F.concat(F.format_string("%12d", col(customer_id)), F.lit("  "), amount)
