"""Decoding of the 12-hour clock text ``hhmm`` + ``A``/``P`` into a 24-hour hour.

The rules are applied step by step, because three audits look at the
intermediate results:

1. append ``M`` to the text (``0143A`` becomes ``0143AM``);
2. cut characters 1-2 (hour), 3-4 (minute) and 5-6 (meridiem);
3. turn a part into an integer only when it looks like ``^[-0-9][0-9]$``;
4. ``12 AM`` becomes hour 0;
5. ``00 PM`` is relabelled ``AM`` (so ``0030P`` is half past midnight);
6. a PM hour below 12 gains 12;
7. any hour above 23 becomes 23.

Everything is a built-in Column expression, so it stays inside whole-stage
code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A clock part becomes an integer only when it has this shape.
CLOCK_PART_PATTERN = r"^[-0-9][0-9]$"

# Four-hour bins of the day: label and inclusive hour range.
HOUR_BINS: tuple[tuple[str, int, int], ...] = (
    ("0_3", 0, 3),
    ("4_7", 4, 7),
    ("8_11", 8, 11),
    ("12_15", 12, 15),
    ("16_19", 16, 19),
    ("20_23", 20, 23),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_meridiem_suffix(text: str | Column) -> Column:
    """The clock text with ``M`` appended; NULL stays NULL."""
    return F.concat(_col(text), F.lit("M"))


def lenient_int(part: str | Column) -> Column:
    """Integer value of a two-character clock part, NULL unless it is digit-shaped."""
    p = _col(part)
    return F.when(p.rlike(CLOCK_PART_PATTERN), p.cast("int"))


def clock_parts(text: str | Column) -> dict[str, Column]:
    """Hour, minute and meridiem as cut from the text, before any repair."""
    s = with_meridiem_suffix(text)
    return {
        "hour": lenient_int(F.substring(s, 1, 2)),
        "minute": lenient_int(F.substring(s, 3, 2)),
        "meridiem": F.substring(s, 5, 2),
    }


def midnight_hour(hour: str | Column, meridiem: str | Column) -> Column:
    """Step 4: ``12 AM`` is hour 0."""
    h, m = _col(hour), _col(meridiem)
    return F.when((m == "AM") & (h == 12), F.lit(0)).otherwise(h)


def relabel_zero_pm(hour: str | Column, meridiem: str | Column) -> Column:
    """Step 5: ``00 PM`` is really ``AM``; returns the meridiem."""
    h, m = _col(hour), _col(meridiem)
    return F.when((m == "PM") & (h == 0), F.lit("AM")).otherwise(m)


def shift_pm_hour(hour: str | Column, meridiem: str | Column) -> Column:
    """Step 6: PM hours below 12 gain 12."""
    h, m = _col(hour), _col(meridiem)
    return F.when((m == "PM") & (h < 12), h + 12).otherwise(h)


def clamp_hour(hour: str | Column, upper: int = 23) -> Column:
    """Step 7: cap the hour; NULL stays NULL (unlike ``least``)."""
    h = _col(hour)
    return F.when(h > upper, F.lit(upper)).otherwise(h)


def decode_clock(df: DataFrame, text: str = "violation_time", prefix: str = "_clock_") -> DataFrame:
    """Add the decoding steps of ``text`` as columns, one projection per step.

    Adds ``<prefix>hour`` (the final 24-hour hour), ``<prefix>minute``,
    ``<prefix>meridiem`` (after the ``00 PM`` relabelling) and
    ``<prefix>raw_hour`` / ``<prefix>raw_meridiem`` (as cut). Each step reads
    the previous step's column instead of nesting its expression, so the
    generated code stays small even though every step refers to the hour
    several times.
    """
    p = prefix
    parts = clock_parts(text)
    return (
        df.withColumns({f"{p}raw_hour": parts["hour"], f"{p}minute": parts["minute"],
                        f"{p}raw_meridiem": parts["meridiem"]})
        .withColumn(f"{p}h1", midnight_hour(f"{p}raw_hour", f"{p}raw_meridiem"))
        .withColumn(f"{p}meridiem", relabel_zero_pm(f"{p}h1", f"{p}raw_meridiem"))
        .withColumn(f"{p}h2", shift_pm_hour(f"{p}h1", f"{p}meridiem"))
        .withColumn(f"{p}hour", clamp_hour(f"{p}h2"))
        .drop(f"{p}h1", f"{p}h2")
    )


def is_kept_time(text: str | Column) -> Column:
    """True unless the clock text is NULL or a missing-value token starting with ``na``.

    NULL text gives false, not NULL, so the flag can be used as a plain filter.
    """
    t = _col(text)
    return F.coalesce(~with_meridiem_suffix(t).startswith("na"), F.lit(False))


def hour_bin(hour: str | Column, fallback: str | None = None) -> Column:
    """Label a 24-hour hour with its four-hour bin; other hours get ``fallback``."""
    h = _col(hour)
    expr = None
    for label, lo, hi in HOUR_BINS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback).cast("string"))
