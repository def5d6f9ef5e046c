"""Date helpers: calendar-year ranges, seasons, ISO weekdays and UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month numbers of each season; December is Winter.
SEASON_MONTHS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Fall", (9, 10, 11)),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_calendar_year(date_col: str | Column, year: int) -> Column:
    """True for dates inside ``year``.

    Written as a half-open range on the date itself rather than ``year(d) = y``
    so that Parquet row-group statistics can skip whole row groups.
    """
    d = _col(date_col)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def season(month: str | Column) -> Column:
    """Season name of a month number; NULL for NULL or out-of-range months."""
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def iso_weekday(date_col: str | Column) -> Column:
    """ISO day of the week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(date_col)) + 1).cast("int")


def utc_date(ts_col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = _col(ts_col)
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
