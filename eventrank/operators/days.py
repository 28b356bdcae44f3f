"""Choosing input days: trailing calendar windows, newest available days, gaps.

``as_of`` is always a parameter, never the clock, so a job gives the same
answer whenever it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _date(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def trailing_days(df: DataFrame, date_col: str, as_of, days: int = 10) -> DataFrame:
    """Rows dated in the ``days`` calendar days before ``as_of`` (``as_of`` excluded).

    A missing day is not replaced by an older one.
    """
    d = _date(as_of)
    return df.where(F.col(date_col).between(F.date_sub(d, days), F.date_sub(d, 1)))


def latest_available_days(df: DataFrame, date_col: str, as_of, n: int = 6) -> DataFrame:
    """Rows of the ``n`` newest distinct days that exist, up to and including ``as_of``.

    The distinct days form a table with one row per day; the newest ``n`` are
    chosen with a bounded top-k and joined back with a left semi join.
    """
    d = _date(as_of)
    days = (
        df.where(F.col(date_col) <= d)
        .select(date_col)
        .where(F.col(date_col).isNotNull())
        .distinct()
        .orderBy(F.col(date_col).desc())
        .limit(n)
    )
    return df.join(F.broadcast(days), date_col, "left_semi")


def missing_days(days: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Calendar days between the first and last day of ``days`` on which no row exists."""
    span = days.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("missing_day"))
    present = days.select(F.col(date_col).alias("missing_day")).where(F.col("missing_day").isNotNull()).distinct()
    return calendar.join(present, "missing_day", "left_anti")
