"""The ticket cleaning chain, one function per stage.

raw -> deduplicated -> in year -> state repaired -> clock split -> midnight
repaired -> PM shifted -> timed (clamped, missing times dropped).

Each stage takes and returns a DataFrame, so audits can read the stage they
need and Catalyst fuses the stacked projections into one codegen stage. The
only shuffle of the chain is the deduplication by summons number; it comes
before the year filter on purpose, because a key's survivor decides whether
the ticket is in the year at all.

Counting rows is cheap next to that shuffle, so audits count the raw table
separately (Parquet answers a bare count from its footers) rather than carry
copy counts through the deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import clock
from ticketlens.functions.calendar import in_calendar_year
from ticketlens.operators.dedup import dedup_by_key
from ticketlens.schema import KEY, PAYLOAD_COLUMNS, STATE_SENTINEL, TARGET_YEAR, TICKET_COLUMNS

CLEAN_COLUMNS: tuple[str, ...] = TICKET_COLUMNS + ("violation_hour", "violation_minute")


def ticket_columns(df: DataFrame) -> DataFrame:
    """The ten ticket columns in export order."""
    return df.select(*TICKET_COLUMNS)


def dedup_tickets(raw: DataFrame) -> DataFrame:
    """One row per summons number.

    The survivor is the first copy ordered by every other column in export
    order, ascending with NULLs last; text compares by code point, so case and
    spaces matter. Exact repeats collapse to one row.
    """
    return dedup_by_key(ticket_columns(raw), KEY, order_by=PAYLOAD_COLUMNS)


def tickets_in_year(deduped: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Deduplicated tickets issued in ``year``; NULL dates are dropped."""
    return deduped.where(in_calendar_year("issue_date", year))


def commonest_state(in_year: DataFrame, sentinel: str = STATE_SENTINEL) -> DataFrame:
    """At most one row: the most frequent state other than the sentinel and NULL.

    A tie goes to the smallest value by code point. Empty when no real state
    exists.
    """
    state = F.col("registration_state")
    return (
        in_year.where(state.isNotNull() & (state != sentinel))
        .groupBy(state)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), state.asc())
        .limit(1)
        .select(state.alias("replacement_state"))
    )


def replacement_state(in_year: DataFrame, sentinel: str = STATE_SENTINEL,
                      replacement: str | Column | None = None) -> Column:
    """The replacement as a Column: the given value or Column, or a scalar subquery.

    The subquery keeps the plan lazy and JVM-side; Spark evaluates it once and
    inlines the single value, reusing the deduplication shuffle of the main
    query instead of recomputing it.
    """
    if isinstance(replacement, Column):
        return replacement
    if replacement is not None:
        return F.lit(replacement)
    return commonest_state(in_year, sentinel).scalar()


def repair_registration_state(
    in_year: DataFrame,
    sentinel: str = STATE_SENTINEL,
    replacement: str | Column | None = None,
) -> DataFrame:
    """Replace the sentinel state with the commonest real state.

    Matching is exact: no trimming and case matters. If no real state exists
    the sentinel stays. Row count is conserved.
    """
    state = F.col("registration_state")
    rep = F.coalesce(replacement_state(in_year, sentinel, replacement), F.lit(sentinel))
    return in_year.withColumn(
        "registration_state", F.when(state == sentinel, rep).otherwise(state)
    )


def split_clock(df: DataFrame) -> DataFrame:
    """Append ``M`` to the clock text and cut hour, minute and meridiem from it.

    ``violation_time`` now holds the suffixed text; the parts are as parsed,
    before any repair.
    """
    parts = clock.clock_parts("violation_time")
    return df.withColumns(
        {
            "violation_time": clock.with_meridiem_suffix("violation_time"),
            "violation_hour": parts["hour"],
            "violation_minute": parts["minute"],
            "violation_ampm": parts["meridiem"],
        }
    )


def repair_midnight(split: DataFrame) -> DataFrame:
    """``12 AM`` becomes hour 0, then ``00 PM`` is relabelled ``AM``."""
    h = clock.midnight_hour("violation_hour", "violation_ampm")
    return split.withColumn("violation_hour", h).withColumn(
        "violation_ampm", clock.relabel_zero_pm("violation_hour", "violation_ampm")
    )


def shift_pm(midnight: DataFrame) -> DataFrame:
    """PM hours below 12 gain 12."""
    return midnight.withColumn(
        "violation_hour", clock.shift_pm_hour("violation_hour", "violation_ampm")
    )


def finish_times(shifted: DataFrame) -> DataFrame:
    """Clamp hours above 23, drop rows without a time, drop the meridiem."""
    kept = F.coalesce(~F.col("violation_time").startswith("na"), F.lit(False))
    return (
        shifted.withColumn("violation_hour", clock.clamp_hour("violation_hour"))
        .where(kept)
        .drop("violation_ampm")
    )


def clock_stages(base: DataFrame) -> dict[str, DataFrame]:
    """The intermediate clock stages, for the audits that inspect them."""
    split = split_clock(base)
    midnight = repair_midnight(split)
    shifted = shift_pm(midnight)
    return {"split": split, "midnight": midnight, "shifted": shifted, "timed": finish_times(shifted)}


def timed_tickets(base: DataFrame) -> DataFrame:
    """Clock repair without the audit columns: the same result as the staged chain."""
    kept = base.where(clock.is_kept_time("violation_time"))
    return clock.decode_clock(kept, "violation_time", "_clock_").select(
        *[c for c in TICKET_COLUMNS if c != "violation_time"],
        clock.with_meridiem_suffix("violation_time").alias("violation_time"),
        F.col("_clock_hour").alias("violation_hour"),
        F.col("_clock_minute").alias("violation_minute"),
    ).select(*CLEAN_COLUMNS)


def repaired_year(raw: DataFrame, year: int = TARGET_YEAR, sentinel: str = STATE_SENTINEL,
                  replacement: str | None = None) -> DataFrame:
    """Deduplicate, keep ``year`` and repair the sentinel state."""
    return repair_registration_state(tickets_in_year(dedup_tickets(raw), year), sentinel, replacement)


def clean_tickets(raw: DataFrame, year: int = TARGET_YEAR, sentinel: str = STATE_SENTINEL,
                  replacement: str | None = None) -> DataFrame:
    """The whole cleaning chain; one row per summons number.

    Columns: the ten ticket columns (``violation_time`` with ``M`` appended,
    kept as decoded), ``violation_hour`` (24-hour; NULL or negative
    when the text had no usable hour) and ``violation_minute``.
    """
    return timed_tickets(repaired_year(raw, year, sentinel, replacement))
