"""Calendar-quarter expressions over a date or timestamp column.

Quarters are numbered 0 to 3 (January-March is 0), as the lake's batch names
use them. Every function is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_PREFIX = "crime_data"


def report_year(c: Column) -> Column:
    return F.year(c).cast("int")


def report_quarter(c: Column) -> Column:
    """Zero-based calendar quarter."""
    return (F.quarter(c) - 1).cast("int")


def quarter_start(c: Column) -> Column:
    """First calendar day of the quarter, as a date."""
    return F.trunc(c.cast("date"), "quarter")


def quarter_end(c: Column) -> Column:
    """Last calendar day of the quarter, as a date."""
    return F.last_day(F.add_months(quarter_start(c), 2))


def batch_name(year: Column, quarter: Column, prefix: str = BATCH_PREFIX) -> Column:
    """Lake object of a quarter, such as crime_data/2015|0.csv; null when a part is null."""
    return F.concat(F.lit(f"{prefix}/"), year.cast("string"), F.lit("|"), quarter.cast("string"), F.lit(".csv"))


def quarter_of(day: dt.date) -> tuple[int, int]:
    """(year, zero-based quarter) of a date; only year and month count."""
    return day.year, (day.month - 1) // 3


def quarter_first_day(year: int, quarter: int) -> dt.date:
    return dt.date(year, 3 * quarter + 1, 1)


def next_quarter(year: int, quarter: int) -> tuple[int, int]:
    return (year + 1, 0) if quarter == 3 else (year, quarter + 1)


def quarter_last_day(year: int, quarter: int) -> dt.date:
    ny, nq = next_quarter(year, quarter)
    return quarter_first_day(ny, nq) - dt.timedelta(days=1)


def quarters_between(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    """Every quarter from the one containing first to the one containing last."""
    out = []
    y, q = quarter_of(first)
    end = quarter_of(last)
    while (y, q) <= end:
        out.append((y, q))
        y, q = next_quarter(y, q)
    return out


def ntz(day: dt.date | str) -> Column:
    """Midnight of a bare date as a zoneless timestamp literal."""
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def in_quarter_range(c: Column, first: tuple[int, int], last: tuple[int, int]) -> Column:
    """c in [start of quarter first, start of the quarter after last)."""
    lo = quarter_first_day(*first)
    hi = quarter_first_day(*next_quarter(*last))
    return (c >= ntz(lo)) & (c < ntz(hi))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
