"""Date filters: the five-year lookback, comparison ranges and named history periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named history periods, as offered by the bar download: days, calendar
# months or calendar years back from the reference date, year to date, or all.
HISTORY_PERIODS = ["1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"]
_DAYS = {"1d": 1, "5d": 5}
_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}

DEFAULT_LOOKBACK_DAYS = 1825


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def lookback(df: DataFrame, as_of: str | dt.date, days: int = DEFAULT_LOOKBACK_DAYS,
             date_col: str = "date") -> DataFrame:
    """Rows dated strictly after ``as_of - days``; later dates, even past ``as_of``, stay."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    return df.filter(F.col(date_col) > F.lit(cutoff))


def date_range(df: DataFrame, start: str | dt.date, end: str | dt.date,
               date_col: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included."""
    return df.filter(F.col(date_col).between(F.lit(as_date(start)), F.lit(as_date(end))))


def period_condition(period: str, as_of: str | dt.date, date_col: str = "date") -> Column:
    """True for dates inside ``period`` ending at ``as_of`` (never after ``as_of``).

    Month and year steps that land past a month's end use its last day.
    """
    if period not in HISTORY_PERIODS:
        raise ValueError(f"unknown history period {period!r}; use one of {HISTORY_PERIODS}")
    ref = F.lit(as_date(as_of))
    d = F.col(date_col)
    upper = d <= ref
    if period == "max":
        return upper
    if period == "ytd":
        return upper & (d >= F.trunc(ref, "year"))
    if period in _DAYS:
        return upper & (d > F.date_sub(ref, _DAYS[period]))
    return upper & (d > F.add_months(ref, -_MONTHS[period]))


def history_period(df: DataFrame, period: str = "max", as_of: str | dt.date = "2026-12-31",
                   date_col: str = "date") -> DataFrame:
    """Rows inside a named history period ending at ``as_of``."""
    return df.filter(period_condition(period, as_of, date_col))


def tag_periods(df: DataFrame, periods: list[str], as_of: str | dt.date,
                date_col: str = "date") -> DataFrame:
    """One copy of each row per period that contains its date, with a ``period`` column.

    Each row is copied at most ``len(periods)`` times, by a generator, with no join.
    """
    tags = F.array(*[F.when(period_condition(p, as_of, date_col), F.lit(p)) for p in periods])
    return (df.withColumn("period", F.explode(tags))
            .filter(F.col("period").isNotNull()))
