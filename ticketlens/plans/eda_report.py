"""The whole exploratory ticket report, computed from one cleaned snapshot.

The expensive part of every report is the deduplication shuffle. The report
runs it once, writes the deduplicated rows to storage, and derives everything
else from that written snapshot: the year's repaired tickets are a filter and
a projection of it, and the cleaned tickets a filter and projection of those. Writing, rather than caching, cuts the
lineage, so a lost executor costs a re-read instead of a re-shuffle.

Most reports only count tickets by a few columns with few values each. Equal
tickets are merged once for each such set of columns, and the reports count
the merged rows, whose number hardly grows with the table. In the same way
the duplicate audits share the rows of repeated summons numbers, and the
plate rankings start from the written plate histories.
Each report is written under ``<out>/reports/<name>``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketlens.operators.profile import table_profile
from ticketlens.operators.ranking import merge_equal
from ticketlens.plans import audits, cleaning, plates, reports, revenue
from ticketlens.plans.decode import clock_text_decode
from ticketlens.plans.enrich import enrich_tickets
from ticketlens.schema import TARGET_YEAR

CONTENTS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


#: Columns by which equal tickets of the year and equal cleaned tickets are merged for the reports that need no others.
CLOCK_COLUMNS = ("violation_time",)
CODE_COLUMNS = ("issuer_precinct", "registration_state", "violation_code")
CALENDAR_COLUMNS = ("issue_date", "violation_hour", "violation_code")


def report_builders(raw: DataFrame, deduped: DataFrame, base: DataFrame, timed: DataFrame,
                    schedule: DataFrame, funnel: DataFrame, repeated: DataFrame, histories: DataFrame,
                    clocks: DataFrame, codes: DataFrame, calendar: DataFrame, year: int = TARGET_YEAR,
                    as_stored: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Every report of the exploratory analysis but the plate histories, by name.

    ``repeated`` holds the rows of ``raw`` with repeated summons numbers, ``histories`` the history of
    each plate. ``clocks``, ``codes`` and ``calendar`` are the merged tickets of ``base`` and ``timed``.
    """
    in_year = cleaning.tickets_in_year(deduped, year)
    return {
        "table_profile": lambda: table_profile(raw if as_stored is None else as_stored),
        "cleaning_funnel": lambda: funnel,
        "duplicate_summons_audit": lambda: audits.duplicate_summons_audit(repeated),
        "duplicate_conflict_columns": lambda: audits.duplicate_conflict_columns(repeated),
        "text_variant_audit": lambda: audits.text_variant_audit(raw),
        "clock_text_decode": lambda: clock_text_decode(raw),
        "issue_year_audit": lambda: audits.issue_year_audit(deduped, year),
        "tickets_by_month": lambda: reports.tickets_by_month(deduped),
        "state_repair_check": lambda: audits.state_repair_check(in_year, base),
        "tickets_by_state": lambda: reports.top_values(in_year, "registration_state", 15),
        "tickets_by_state_imputed": lambda: reports.top_values(codes, "registration_state", 15),
        "missing_value_audit": lambda: audits.missing_value_audit(base),
        "missing_token_audit": lambda: audits.missing_value_audit(base, tokens=("nan",)),
        "preview_rows": lambda: audits.preview_rows(base),
        "top_violation_codes": lambda: reports.top_values(codes, "violation_code", 5),
        "top_body_types": lambda: reports.top_values(base, "vehicle_body_type", 5),
        "top_vehicle_makes": lambda: reports.top_values(base, "vehicle_make", 5),
        "top_violation_precincts": lambda: reports.top_violation_precincts(base),
        "top_issuer_precincts": lambda: reports.top_issuer_precincts(codes),
        "top_codes_by_precinct": lambda: reports.top_codes_by_precinct(codes),
        "codes_common_to_precincts": lambda: reports.codes_common_to_precincts(reports.top_codes_by_precinct(codes)),
        "top_codes_every_precinct": lambda: reports.top_codes_every_precinct(codes),
        "top_codes_by_state": lambda: reports.top_codes_by_state(codes),
        "chart_series": lambda: reports.chart_series(base),
        "invalid_clock_audit": lambda: audits.invalid_clock_audit(clocks),
        "ambiguous_hour_audit": lambda: audits.ambiguous_hour_audit(clocks),
        "pm_hour_audit": lambda: audits.pm_hour_audit(clocks),
        "hour_overflow_audit": lambda: audits.hour_overflow_audit(clocks),
        "hour_domain_audit": lambda: audits.hour_domain_audit(calendar),
        "top_codes_by_hour_bin": lambda: reports.top_codes_by_hour_bin(calendar),
        "tickets_by_hour_bin": lambda: reports.tickets_by_hour_bin(calendar),
        "code_hour_bin_share": lambda: reports.code_hour_bin_share(calendar),
        "tickets_by_hour": lambda: reports.tickets_by_hour(calendar),
        "top_codes_timed": lambda: revenue.top_codes_timed(calendar),
        "tickets_by_season": lambda: reports.tickets_by_season(calendar),
        "top_codes_by_season": lambda: reports.top_codes_by_season(calendar),
        "monthly_code_counts": lambda: reports.monthly_code_counts(calendar),
        "tickets_by_weekday": lambda: reports.tickets_by_weekday(calendar),
        "weekday_hour_heatmap": lambda: reports.weekday_hour_heatmap(calendar),
        "daily_ticket_counts": lambda: reports.daily_ticket_counts(calendar),
        "ticket_fines": lambda: revenue.ticket_fines(timed, schedule),
        "fine_revenue": lambda: revenue.fine_revenue(revenue.ticket_fines(timed, schedule)),
        "fine_revenue_all_codes": lambda: revenue.fine_revenue_all_codes(calendar, schedule),
        "revenue_by_season": lambda: revenue.revenue_by(reports.with_season(calendar), schedule, "season"),
        "revenue_by_issuer_precinct": lambda: revenue.revenue_by(timed, schedule, "issuer_precinct"),
        "unpriced_codes_audit": lambda: revenue.unpriced_codes_audit(calendar, schedule),
        "enriched_tickets": lambda: enrich_tickets(timed, schedule),
        "repeat_offender_plates": lambda: plates.repeat_offender_plates(histories, counted=True),
        "approx_distinct_plates_by_state": lambda: plates.approx_distinct_plates(deduped, "registration_state"),
        "approx_daily_distinct_plates": lambda: plates.approx_distinct_plates(timed, "issue_date"),
        "approx_top_plates": lambda: plates.approx_top_plates(histories, counted=True),
        "precinct_hour_heatmap": lambda: reports.precinct_hour_heatmap(timed),
        "plate_fine_exposure": lambda: plates.plate_fine_exposure(deduped, schedule),
    }


def run_report(spark: SparkSession, raw: DataFrame, schedule: DataFrame, out: str,
               year: int = TARGET_YEAR, concurrency: int = 4, as_stored: DataFrame | None = None) -> DataFrame:
    """Write every report under ``out`` and return the table of contents (report, rows, path).

    ``as_stored`` is the dump without its declared types, for the table profile.

    Most reports are small aggregates of the snapshots, each too small to
    fill a cluster on its own, so up to ``concurrency`` report jobs are
    submitted at once from separate threads and Spark schedules their tasks
    side by side.
    """
    def snapshot(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out, "snapshots", name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, build = item
        path = os.path.join(out, "reports", name)
        build().write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    deduped = snapshot("deduplicated", cleaning.dedup_tickets(raw))
    base = snapshot("repaired_year", cleaning.repair_registration_state(cleaning.tickets_in_year(deduped, year)))
    timed = cleaning.timed_tickets(base)
    funnel = audits.funnel_from_deduped(raw, deduped, year)

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        shared = [
            pool.submit(snapshot, "repeated_numbers", audits.repeated_rows(raw)),
            pool.submit(write, ("plate_ticket_history", lambda: plates.plate_ticket_history(deduped))),
            pool.submit(snapshot, "clock_texts", merge_equal(base, CLOCK_COLUMNS)),
            pool.submit(snapshot, "codes", merge_equal(base, CODE_COLUMNS)),
            pool.submit(snapshot, "calendar", merge_equal(timed, CALENDAR_COLUMNS)),
        ]
        repeated, history, clocks, codes, calendar = (job.result() for job in shared)
        builders = report_builders(raw, deduped, base, timed, schedule, funnel, repeated, spark.read.parquet(history[2]),
                                   clocks, codes, calendar, year, as_stored)
        contents = [history, *pool.map(write, builders.items())]
    return spark.createDataFrame(contents, CONTENTS_SCHEMA)
