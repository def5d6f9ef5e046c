"""Data-quality audits: NULLs, duplicates, clock texts, years and text variants.

Each audit is a single aggregate (or two stacked partial aggregates) over the
stage it inspects; none collects a group of rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.calendar import in_calendar_year
from ticketlens.functions.clock import is_kept_time
from ticketlens.functions.text import canonical_text
from ticketlens.operators.profile import null_profile
from ticketlens.operators.ranking import frequency, row_count
from ticketlens.plans import cleaning
from ticketlens.schema import KEY, PAYLOAD_COLUMNS, STATE_SENTINEL, TARGET_YEAR, TEXT_COLUMNS, TICKET_COLUMNS


def missing_value_audit(base: DataFrame, tokens: tuple[str, ...] = ()) -> DataFrame:
    """Row count and per-column missing counts of the ten ticket columns, one pass."""
    return null_profile(base, TICKET_COLUMNS, missing_tokens=tokens)


def ambiguous_hour_audit(base: DataFrame) -> DataFrame:
    """Counts of ``00 PM``, ``12 AM`` and negative hours as parsed, before repair."""
    split = cleaning.split_clock(base)
    h, m = F.col("violation_hour"), F.col("violation_ampm")
    hits = split.where(((h == 0) & (m == "PM")) | ((h == 12) & (m == "AM")) | (h < 0))
    return frequency(hits, ["violation_hour", "violation_ampm"])


def pm_hour_audit(base: DataFrame) -> DataFrame:
    """PM hours below 12 after the midnight repair, i.e. those about to be shifted."""
    midnight = cleaning.repair_midnight(cleaning.split_clock(base))
    hits = midnight.where((F.col("violation_ampm") == "PM") & (F.col("violation_hour") < 12))
    return frequency(hits, ["violation_hour", "violation_ampm"])


def hour_overflow_audit(base: DataFrame) -> DataFrame:
    """One row: PM rows whose shifted hour exceeds 23, before clamping."""
    shifted = cleaning.shift_pm(cleaning.repair_midnight(cleaning.split_clock(base)))
    over = (F.col("violation_hour") > 23) & (F.col("violation_ampm") == "PM")
    return shifted.where(over).agg(row_count(shifted).alias("records"))


def hour_domain_audit(timed: DataFrame) -> DataFrame:
    """The distinct hours left after cleaning."""
    return timed.select("violation_hour").distinct()


def invalid_clock_audit(base: DataFrame) -> DataFrame:
    """Classify each clock text by its first applicable defect and count the classes."""
    t = F.col("violation_time")
    # Class name and the whole-text pattern that defines it, checked in this order.
    patterns = (
        ("well_formed", r"^(0[1-9]|1[0-2])[0-5][0-9][AP]\z"),
        ("zero_hour", r"^00[0-5][0-9][AP]\z"),
        ("hour_13_23", r"^(1[3-9]|2[0-3])[0-5][0-9][AP]\z"),
        ("hour_over_23", r"^(2[4-9]|[3-9][0-9])[0-9][0-9][AP]\z"),
        ("minute_over_59", r"^[0-9][0-9][6-9][0-9][AP]\z"),
    )
    cls = F.when(t.isNull(), F.lit("null")).when(t.startswith("na"), F.lit("missing_token"))
    for name, pattern in patterns:
        cls = cls.when(t.rlike(pattern), F.lit(name))
    return frequency(base.withColumn("clock_class", cls.otherwise(F.lit("other"))), "clock_class")


def issue_year_audit(deduped: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Deduplicated tickets per issue year, flagging the target year."""
    years = deduped.select(F.year("issue_date").alias("issue_year"))
    return frequency(years, "issue_year", "tickets").withColumn(
        "in_target", F.coalesce(F.col("issue_year") == year, F.lit(False))
    )


def text_variant_audit(raw: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Text values that differ from their trimmed upper-case form, per column.

    Only differing values are counted as (column, value) rows, so the
    aggregate sees a small fraction of the table.
    """
    variants = F.array(
        *[F.when(F.col(c) != canonical_text(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in columns]
    )
    pairs = raw.select(F.explode(variants).alias("v")).where(F.col("v").isNotNull()).select("v.column_name", "v.value")
    return frequency(pairs, ["column_name", "value"]).select(
        "column_name", "value", canonical_text("value").alias("canonical"), "frequency"
    )


def duplicate_summons_audit(raw: DataFrame) -> DataFrame:
    """Summons numbers with two or more rows: copies, and distinct versions among them.

    Two stacked partial aggregates: by whole row (exact repeats collapse,
    NULL equal to NULL), then by summons number. Neither moves a hot key's
    rows to one task.
    """
    versions = raw.select(*TICKET_COLUMNS).groupBy(*TICKET_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(KEY).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") >= 2)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """The rows whose summons number occurs more than once."""
    repeated = raw.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(KEY)
    return raw.join(repeated, KEY, "left_semi")


def duplicate_conflict_columns(raw: DataFrame) -> DataFrame:
    """For summons numbers whose copies disagree, how many disagree in each column.

    Only rows of repeated numbers, a few percent, are compared. A column
    disagrees within a number when its values hold two distinct non-NULL
    values (min differs from max) or mix NULL with non-NULL.
    """
    n = F.count(F.lit(1))
    flags = [
        F.coalesce((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n)), F.lit(False)).alias(c)
        for c in PAYLOAD_COLUMNS
    ]
    per_key = repeated_rows(raw.select(*TICKET_COLUMNS)).groupBy(KEY).agg(*flags)
    totals = per_key.agg(*[F.count_if(F.col(c)).alias(c) for c in PAYLOAD_COLUMNS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in PAYLOAD_COLUMNS)
    return totals.selectExpr(f"stack({len(PAYLOAD_COLUMNS)}, {stacked}) as (column_name, conflicting_summons)")


def state_repair_check(in_year: DataFrame, repaired: DataFrame, sentinel: str = STATE_SENTINEL) -> DataFrame:
    """One row comparing the tickets before and after the sentinel repair.

    Both sides are counted by state, each on its own, so a repair that loses,
    doubles or changes other rows shows up. The replacement is the state that
    gained rows (the largest gain); without one, the sentinel itself.
    """
    counted = lambda df, side: df.groupBy("registration_state").agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))
    states = counted(in_year, "before").unionByName(counted(repaired, "after"))
    n = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0))
    states = states.groupBy("registration_state").agg(n("before").alias("before"), n("after").alias("after"))
    gain = F.col("after") - F.col("before")
    is_sentinel = F.coalesce(F.col("registration_state") == sentinel, F.lit(False))
    # Smallest code point among equal gains, and the commonest real state if nothing had to be replaced.
    rank = F.struct((-gain).alias("gain"), (-F.col("before")).alias("size"), F.col("registration_state").alias("state"), "before", "after")
    chosen = F.min(F.when(F.col("registration_state").isNotNull() & ~is_sentinel & (gain >= 0), rank))
    total = lambda c, only=F.lit(True): F.coalesce(F.sum(F.when(only, F.col(c))), F.lit(0))
    row = states.agg(
        chosen.alias("r"),
        total("before", is_sentinel).alias("sentinel_before"), total("after", is_sentinel).alias("sentinel_after"),
        total("before").alias("rows_before"), total("after").alias("rows_after"),
    )
    return row.select(
        F.coalesce("r.state", F.lit(sentinel)).alias("replacement_state"),
        "sentinel_before", "sentinel_after",
        F.coalesce("r.before", "sentinel_before").alias("replacement_before"),
        F.coalesce("r.after", "sentinel_after").alias("replacement_after"),
        "rows_before", "rows_after",
    )


def funnel_from_deduped(raw: DataFrame, deduped: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Cleaning funnel counts: the raw row count, then one aggregate over the deduplicated rows.

    The raw count is a scalar subquery over a bare count, which Parquet
    answers from its footers; the other three counts share one pass.
    """
    raw_rows = raw.select(F.lit(1).alias("one")).agg(F.count(F.lit(1))).scalar()
    in_year = F.coalesce(in_calendar_year("issue_date", year), F.lit(False))
    counts = deduped.agg(
        F.count(F.lit(1)).alias("deduped_rows"),
        F.count_if(in_year).alias("in_year_rows"),
        F.count_if(in_year & is_kept_time("violation_time")).alias("timed_rows"),
    )
    return counts.select(raw_rows.alias("raw_rows"), "deduped_rows", "in_year_rows", "timed_rows")


def cleaning_funnel(raw: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Row counts before and after each cleaning step that removes rows.

    One shuffle (the deduplication) feeds the three stage counts; the raw
    count is a bare count of the input.
    """
    return funnel_from_deduped(raw, cleaning.dedup_tickets(raw), year)


def preview_rows(base: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` rows with the smallest summons numbers."""
    return base.orderBy(F.col(KEY).asc_nulls_last()).limit(n)
