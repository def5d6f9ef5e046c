"""Runnable jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds
``parking_tickets.parquet``, ``fine_schedule.parquet`` and
``ticket_file_lines.parquet``. Jobs return lazy DataFrames; the caller runs
them. Jobs that must write tables write them under the session's checkpoint
folder (see ``ticketlens.session``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.profile import table_profile as profile_table
from ticketlens.plans import audits, cleaning, plates, reports, revenue
from ticketlens.plans import combinations as codes_together
from ticketlens.plans.bursts import ticket_bursts as find_bursts
from ticketlens.plans.decode import clock_text_decode as decode_clock_texts
from ticketlens.plans.deliveries import file_delivery_audit as audit_deliveries
from ticketlens.plans.deliveries import held_line_report as list_held_lines
from ticketlens.plans.deliveries import late_ticket_audit as audit_late_tickets
from ticketlens.plans.eda_report import run_report
from ticketlens.plans.enrich import enrich_tickets as enrich
from ticketlens.plans.incremental import load_all, load_deliveries, pending_deliveries
from ticketlens.plans.misread_plates import misread_plates as find_misread_plates
from ticketlens.plans.number_ranges import range_differences
from ticketlens.plans.number_ranges import summons_number_gaps as find_gaps
from ticketlens.plans.plate_sketches import daily_plate_sketches, distinct_plates
from ticketlens.plans.publish import publish_clean_tickets
from ticketlens.plans.sql_views import top_codes_by_hour_bin_sql
from ticketlens.plans.ticket_log import TicketLog
from ticketlens.plans.vehicle_details import fill_vehicle_details as fill_details
from ticketlens.plans.versions import extend_history, version_history
from ticketlens.plans.versions import tickets_as_of as restore_tickets
from ticketlens.schema import TICKET_COLUMNS
from ticketlens.session import new_work_dir
from ticketlens.sources import delivered_lines
from ticketlens.sources.tables import read_file_lines, read_fine_schedule, read_line_arrivals, read_table, read_tickets, table_path
from ticketlens.streaming import repeat_alerts, ticket_stream


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_tickets(spark, folder)


def _deduped(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_tickets(_raw(spark, folder))


def _in_year(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.tickets_in_year(_deduped(spark, folder))


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repaired_year(_raw(spark, folder))


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tickets(_raw(spark, folder))


# Cleaning stages -------------------------------------------------------------

def dedup_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per summons number with a deterministic survivor."""
    return _deduped(spark, folder)


def tickets_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tickets issued in 2017."""
    return _in_year(spark, folder)


def repair_registration_state(spark: SparkSession, folder: str) -> DataFrame:
    """The year's tickets with the sentinel state replaced by the commonest real state."""
    return _base(spark, folder)


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning chain, written as a table and published as a view."""
    out = new_work_dir(spark, "clean_tickets")
    published, _funnel = publish_clean_tickets(spark, _raw(spark, folder), out)
    return published


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw dump, deduplicated tickets, the year's tickets and the cleaned tickets."""
    return audits.cleaning_funnel(_raw(spark, folder))


def total_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of deduplicated tickets issued in 2017."""
    return _in_year(spark, folder).agg(F.count(F.lit(1)).alias("tickets"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The six repaired tickets of the year with the smallest summons numbers."""
    return audits.preview_rows(_base(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's position, name and SQL type of the raw dump."""
    return profile_table(read_table(spark, folder, "parking_tickets"))


# Rankings ----------------------------------------------------------------------

def tickets_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 registration states with most tickets in the year, before the sentinel is repaired."""
    return reports.top_values(_in_year(spark, folder), "registration_state", 15)


def tickets_by_state_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 registration states with most tickets after the sentinel state is replaced."""
    return reports.top_values(_base(spark, folder), "registration_state", 15)


def top_violation_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The five commonest violation codes of the year."""
    return reports.top_values(_base(spark, folder), "violation_code", 5)


def top_body_types(spark: SparkSession, folder: str) -> DataFrame:
    """The five commonest vehicle body types of the year ('nan' is an ordinary value)."""
    return reports.top_values(_base(spark, folder), "vehicle_body_type", 5)


def top_vehicle_makes(spark: SparkSession, folder: str) -> DataFrame:
    """The five commonest vehicle makes of the year ('nan' is an ordinary value)."""
    return reports.top_values(_base(spark, folder), "vehicle_make", 5)


def top_violation_precincts(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest violation precincts, leaving out the erroneous precinct 0."""
    return reports.top_violation_precincts(_base(spark, folder))


def top_issuer_precincts(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest issuing precincts, leaving out the erroneous precinct 0."""
    return reports.top_issuer_precincts(_base(spark, folder))


def top_codes_by_precinct(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten codes within each of the three busiest issuing precincts, computed from the data."""
    return reports.top_codes_by_precinct(_base(spark, folder))


def top_codes_every_precinct(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten codes within every issuing precinct, for per-precinct reports."""
    return reports.top_codes_every_precinct(_base(spark, folder))


def codes_common_to_precincts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in the top ten of every one of the three busiest issuing precincts, counts summed."""
    return reports.codes_common_to_precincts(reports.top_codes_by_precinct(_base(spark, folder)))


def top_codes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The three commonest codes for each registration state after the repair."""
    return reports.top_codes_by_state(_base(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """The data behind the precinct bar charts (two precinct rankings, codes per busy precinct)."""
    return reports.chart_series(_base(spark, folder))


# Time of day, calendar ------------------------------------------------------------

def top_codes_by_hour_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: codes of the top three count ranks in each four-hour bin, ties kept."""
    return reports.top_codes_by_hour_bin(_timed(spark, folder))


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report as Spark SQL text over the cleaned tickets published as a view."""
    return top_codes_by_hour_bin_sql(spark, _timed(spark, folder), view="timed_tickets")


def tickets_by_hour_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per four-hour bin of the day (NULL bin for unusable hours)."""
    return reports.tickets_by_hour_bin(_timed(spark, folder))


def code_hour_bin_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's count in each four-hour bin and its share of the bin."""
    return reports.code_hour_bin_share(_timed(spark, folder))


def tickets_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per 24-hour hour (NULL and negative hours are their own groups)."""
    return reports.tickets_by_hour(_timed(spark, folder))


def top_codes_timed(spark: SparkSession, folder: str) -> DataFrame:
    """The three commonest codes among the cleaned tickets."""
    return revenue.top_codes_timed(_timed(spark, folder))


def tickets_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per season of the issue month (December is Winter)."""
    return reports.tickets_by_season(_timed(spark, folder))


def top_codes_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The three commonest codes in each season."""
    return reports.top_codes_by_season(_timed(spark, folder))


def monthly_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per issue month and code, for code trends through the year."""
    return reports.monthly_code_counts(_timed(spark, folder))


def tickets_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per ISO day of the week."""
    return reports.tickets_by_weekday(_timed(spark, folder))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per ISO day of the week and hour of the day."""
    return reports.weekday_hour_heatmap(_timed(spark, folder))


def precinct_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per issuing precinct and hour of the day, for patrol scheduling."""
    return reports.precinct_hour_heatmap(_timed(spark, folder))


def daily_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets per issue date, with a running total through the year."""
    return reports.daily_ticket_counts(_timed(spark, folder))


def tickets_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tickets per issue year and month over the whole dump, stragglers included."""
    return reports.tickets_by_month(_deduped(spark, folder))


# Audits ------------------------------------------------------------------------------

def missing_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and true-NULL count of each ticket column in the year's repaired tickets."""
    return audits.missing_value_audit(_base(spark, folder))


def missing_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Like the missing-value audit, counting the text 'nan' as missing too."""
    return audits.missing_value_audit(_base(spark, folder), tokens=("nan",))


def ambiguous_hour_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of 00 PM, 12 AM and negative hours as parsed, before any clock repair."""
    return audits.ambiguous_hour_audit(_base(spark, folder))


def pm_hour_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of PM hours below 12 that the clock repair is about to shift."""
    return audits.pm_hour_audit(_base(spark, folder))


def hour_overflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    """PM rows whose shifted hour exceeds 23, before clamping."""
    return audits.hour_overflow_audit(_base(spark, folder))


def hour_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct hours left after cleaning."""
    return audits.hour_domain_audit(_timed(spark, folder))


def invalid_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The year's clock texts classified by what is wrong with them, with counts."""
    return audits.invalid_clock_audit(_base(spark, folder))


def clock_text_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct clock text of the dump decoded into hour, minute, meridiem, bin and keep flag."""
    return decode_clock_texts(_raw(spark, folder))


def issue_year_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tickets per issue year, flagging the target year."""
    return audits.issue_year_audit(_deduped(spark, folder))


def text_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Text values that differ from their trimmed upper-case form, with counts."""
    return audits.text_variant_audit(_raw(spark, folder))


def duplicate_summons_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summons numbers with several rows: copies and distinct versions."""
    return audits.duplicate_summons_audit(_raw(spark, folder))


def duplicate_conflict_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For summons numbers whose copies disagree, in how many of them each column disagrees."""
    return audits.duplicate_conflict_columns(_raw(spark, folder))


def state_repair_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts before and after the sentinel repair, proving rows are conserved."""
    return audits.state_repair_check(_in_year(spark, folder), _base(spark, folder))


def summons_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of summons numbers that no ticket of the dump has, for finding lost ticket books."""
    return find_gaps(_raw(spark, folder))


# Revenue -------------------------------------------------------------------------------

def ticket_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned ticket of the three commonest codes with its estimated fine."""
    return revenue.ticket_fines(_timed(spark, folder), read_fine_schedule(spark, folder))


def fine_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and estimated fine total of the three commonest codes."""
    return revenue.fine_revenue(ticket_fines(spark, folder))


def fine_revenue_all_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, fine and estimated fine total of every code in the cleaned tickets."""
    return revenue.fine_revenue_all_codes(_timed(spark, folder), read_fine_schedule(spark, folder))


def revenue_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, priced tickets and estimated fine total per season."""
    timed = reports.with_season(_timed(spark, folder))
    return revenue.revenue_by(timed, read_fine_schedule(spark, folder), "season")


def revenue_by_issuer_precinct(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, priced tickets and estimated fine total per issuing precinct."""
    return revenue.revenue_by(_timed(spark, folder), read_fine_schedule(spark, folder), "issuer_precinct")


def unpriced_codes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in the cleaned tickets that the fine schedule cannot price, with the reason."""
    return revenue.unpriced_codes_audit(_timed(spark, folder), read_fine_schedule(spark, folder))


def enrich_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets with bin, year, month, season and fine, written as a table."""
    out = os.path.join(new_work_dir(spark, "enrich_tickets"), "enriched_tickets")
    enrich(_timed(spark, folder), read_fine_schedule(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# Plates ----------------------------------------------------------------------------------

def plate_ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per plate over the deduplicated dump: tickets, distinct codes, first/last date and states."""
    return plates.plate_ticket_history(_deduped(spark, folder))


def repeat_offender_plates(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty plates with most tickets, leaving out missing and placeholder plates."""
    return plates.repeat_offender_plates(_deduped(spark, folder))


def plate_fine_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty plates with the largest estimated fine total."""
    return plates.plate_fine_exposure(_deduped(spark, folder), read_fine_schedule(spark, folder))


def approx_distinct_plates_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct plates per registration state (HyperLogLog++)."""
    return plates.approx_distinct_plates(_deduped(spark, folder), "registration_state")


def approx_daily_distinct_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct plates ticketed on each issue date of the cleaned year."""
    return plates.approx_distinct_plates(_timed(spark, folder), "issue_date")


#: First and last day of each quarter of the fiscal year, and of the whole year.
PERIODS = tuple((dt.date(*a), dt.date(*b)) for a, b in (
    ((2016, 7, 1), (2016, 9, 30)), ((2016, 10, 1), (2016, 12, 31)), ((2017, 1, 1), (2017, 3, 31)), ((2017, 4, 1), (2017, 6, 30)),
    ((2016, 7, 1), (2017, 6, 30)),
))


def distinct_plates_any_period(spark: SparkSession, folder: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Estimated distinct plates of each period, merged from one stored sketch a day."""
    stored = os.path.join(new_work_dir(spark, "distinct_plates_any_period"), "daily_plates")
    daily_plate_sketches(_deduped(spark, folder)).write.parquet(stored)
    return distinct_plates(spark.read.parquet(stored), periods)


def approx_top_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates holding at least 0.1% of the tickets, with their counts."""
    return plates.approx_top_plates(_deduped(spark, folder))


def misread_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates that are one character apart from another one with the same state and make."""
    return find_misread_plates(_deduped(spark, folder))


def code_combinations(spark: SparkSession, folder: str, percent: int = 1) -> DataFrame:
    """Sets of codes that at least ``percent`` of all plates have tickets for, with how much commoner they are than by chance."""
    baskets = os.path.join(new_work_dir(spark, "code_combinations"), "plate_codes")
    codes_together.plate_codes(_deduped(spark, folder)).write.parquet(baskets)
    return codes_together.code_combinations(spark.read.parquet(baskets), percent)


def ticket_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days with unusually many tickets of one code in one precinct."""
    return find_bursts(_timed(spark, folder))


# Delivered files ---------------------------------------------------------------------------

def ticket_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted delivered line; these and the quarantined lines are written as tables."""
    return delivered_lines.write_ingest(read_file_lines(spark, folder), new_work_dir(spark, "ticket_csv_ingest"))


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line the ingest quarantines, with the reason."""
    return delivered_lines.malformed_line_report(read_file_lines(spark, folder))


def file_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: accepted, quarantined and skipped lines, and whether it was a re-delivery."""
    return audit_deliveries(read_file_lines(spark, folder))


def late_ticket_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: accepted lines, lines more than 30 days late, and the longest lag."""
    return audit_late_tickets(read_file_lines(spark, folder))


def incremental_ticket_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending delivery, earliest first, then check that a rerun finds nothing new."""
    root = new_work_dir(spark, "incremental_ticket_load")
    log = load_all(spark, read_file_lines(spark, folder), root, runs=1)
    return log.tickets()


def ticket_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each delivered ticket with the time it was valid, kept up to date as deliveries arrive."""
    out = new_work_dir(spark, "ticket_version_history")
    accepted = delivered_lines.write_ingest(read_file_lines(spark, folder), out)
    middle = F.lit(accepted.agg(F.percentile_approx("received_at", 0.5)).first()[0])  # one value for both writes
    earlier, later = (accepted.where(x) for x in (F.col("received_at") <= middle, F.col("received_at") > middle))
    first, current = os.path.join(out, "history_first"), os.path.join(out, "history")
    version_history(earlier).write.parquet(first)
    extend_history(spark.read.parquet(first), earlier, later).write.parquet(current)
    return spark.read.parquet(current)


#: The first day of each quarter of the fiscal year, from its second one on, and of the next year.
QUARTERS = tuple(dt.datetime(*day, tzinfo=dt.timezone.utc) for day in ((2016, 10, 1), (2017, 1, 1), (2017, 4, 1), (2017, 7, 1)))


def tickets_as_of(spark: SparkSession, folder: str, moments: Sequence[dt.datetime] = QUARTERS) -> DataFrame:
    """The delivered tickets as they were known at each of ``moments``."""
    accepted = delivered_lines.ticket_csv_ingest(read_file_lines(spark, folder))
    return restore_tickets(version_history(accepted), moments)


def held_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines that still wait for their file's header, and for how long."""
    return list_held_lines(read_line_arrivals(spark, folder))


def _backfill(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The ticket table as the yearly dump started it, and as the delivered files left it."""
    log = TicketLog(spark, new_work_dir(spark, name))
    log.load_dump(_deduped(spark, folder))
    started = log.tickets(before=log.next_batch_id())
    return started, load_all(spark, read_file_lines(spark, folder), log.root).tickets()


def ticket_table_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket table started from the yearly dump and brought up to date with the delivered files."""
    return _backfill(spark, folder, "ticket_table_backfill")[1]


def dump_delivery_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of summons numbers in which deliveries changed the ticket table that the yearly dump started."""
    started, table = _backfill(spark, folder, "dump_delivery_differences")
    return range_differences(started.select(*TICKET_COLUMNS), table)


def compact_ticket_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket table filled in several batches, with its small files merged on the way and at the end."""
    lines, root = read_file_lines(spark, folder), new_work_dir(spark, "compact_ticket_table")
    log = TicketLog(spark, root)
    third = -(-pending_deliveries(log, lines).count() // 3)
    while third and load_deliveries(spark, lines, root, third):
        log.compact()
    return log.tickets()


def fill_vehicle_details(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tickets whose missing state, body type and make come from the same plate's other tickets."""
    out = new_work_dir(spark, "fill_vehicle_details")
    snapshot, filled = os.path.join(out, "deduplicated"), os.path.join(out, "filled")
    _deduped(spark, folder).write.parquet(snapshot)
    fill_details(spark.read.parquet(snapshot)).write.parquet(filled)
    return spark.read.parquet(filled)


def named_precinct_report(spark: SparkSession, folder: str, precincts: Sequence[int] = (19, 14, 1)) -> DataFrame:
    """Codes of the named issuing precincts, with their share there and everywhere else."""
    return reports.named_precinct_report(_base(spark, folder), precincts)


def _streamed(spark: SparkSession, folder: str, name: str, files_per_batch: int = 64):
    source = table_path(folder, "ticket_file_lines*")
    return ticket_stream.run_until_caught_up(
        spark, source, new_work_dir(spark, name), max_files_per_trigger=files_per_batch
    )


def ticket_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arrival ticket table maintained by the streaming ingest of delivered lines."""
    return _streamed(spark, folder, "ticket_stream_ingest").tickets()


def streaming_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running ticket counts per code kept by the streaming ingest, each summons counted once."""
    return ticket_stream.streaming_code_counts(_streamed(spark, folder, "streaming_code_counts"))


def streaming_daily_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running ticket counts per issue date kept by the streaming ingest, however late."""
    return ticket_stream.streaming_daily_ticket_counts(_streamed(spark, folder, "streaming_daily_ticket_counts"))


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined delivered lines per reason, kept by the streaming ingest as deliveries arrive."""
    return ticket_stream.streaming_quarantine_counts(_streamed(spark, folder, "stream_quarantine_counts"))


def streaming_top_codes_by_hour_bin(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report over the 2017 tickets of the streaming ingest."""
    return ticket_stream.streaming_top_codes_by_hour_bin(
        _streamed(spark, folder, "streaming_top_codes_by_hour_bin")
    )


def repeat_ticket_alerts(spark: SparkSession, folder: str, files_per_batch: int = 64) -> DataFrame:
    """Plates that had collected three or more tickets within a week when new ones arrived, kept by the streaming ingest."""
    source, root = table_path(folder, "ticket_file_lines*"), new_work_dir(spark, "repeat_ticket_alerts")
    return repeat_alerts.alert_until_caught_up(spark, source, root, max_files_per_trigger=files_per_batch)


def ticket_eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory report from one cleaned snapshot; returns its table of contents."""
    return run_report(spark, _raw(spark, folder), read_fine_schedule(spark, folder),
                      new_work_dir(spark, "ticket_eda_report"), as_stored=read_table(spark, folder, "parking_tickets"))
