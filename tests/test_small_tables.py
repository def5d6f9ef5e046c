"""Every report and audit on nine tickets, with the answers worked out by hand."""

import datetime as dt
import os

import pytest
from helpers import as_set, ticket, tickets
from pyspark.sql import functions as F

from ticketlens.operators.profile import table_profile
from ticketlens.plans import audits, cleaning, reports
from ticketlens.plans.enrich import enrich_tickets
from ticketlens.plans.vehicle_details import fill_vehicle_details
from ticketlens.schema import FINE_SCHEDULE_SCHEMA

JAN2, JAN3, FEB1, JUL8, JUL9, OLD = (dt.date(2017, 1, 2), dt.date(2017, 1, 3), dt.date(2017, 2, 1), dt.date(2017, 7, 8),
                                     dt.date(2017, 7, 9), dt.date(2016, 5, 1))
ROWS = [
    ticket(1, "A", "NY", JAN2, 21, iprec=14, time="0143A"), ticket(2, "A", "NY", JAN2, 21, iprec=14, time="1230A"),
    ticket(3, "A", "NJ", JAN3, 36, iprec=14, time="0200P"), ticket(4, "B", "NY", JUL8, 21, iprec=19, time="1159P"),
    ticket(5, "B", "99", JUL8, 14, iprec=19, time="1500P"), ticket(6, "BLANKPLATE", "NY", JUL9, 21, iprec=0, time="0030P"),
    ticket(7, None, None, JUL9, None, iprec=None, time="nan"), ticket(8, "C", "NY", OLD, 7, iprec=14, time="0900A"),
    ticket(9, "C", "NY", FEB1, 7, iprec=14, time="9999P"),
]


@pytest.fixture(scope="module")
def deduped(spark):
    return tickets(spark, ROWS)


@pytest.fixture(scope="module")
def base(deduped):
    return cleaning.repaired_year(deduped)


@pytest.fixture(scope="module")
def timed(deduped):
    return cleaning.clean_tickets(deduped)


@pytest.fixture(scope="module")
def schedule(spark):
    return spark.createDataFrame([(21, "x", 65, 45), (36, "y", 50, None), (7, "z", None, None)], FINE_SCHEDULE_SCHEMA)


def test_counts_by_time(deduped, timed):
    assert as_set(reports.tickets_by_hour(timed)) == {(1, 1), (0, 2), (14, 1), (15, 1), (23, 2)}
    assert as_set(reports.tickets_by_weekday(timed)) == {(1, 2), (2, 1), (3, 1), (6, 2), (7, 1)}
    assert as_set(reports.weekday_hour_heatmap(timed)) == {(1, 1, 1), (1, 0, 1), (2, 14, 1), (3, 23, 1), (6, 23, 1), (6, 15, 1), (7, 0, 1)}
    assert as_set(reports.precinct_hour_heatmap(timed)) == {(14, 1, 1), (14, 0, 1), (14, 14, 1), (14, 23, 1), (19, 23, 1), (19, 15, 1), (0, 0, 1)}
    assert as_set(reports.monthly_code_counts(timed)) == {(1, 21, 2), (1, 36, 1), (2, 7, 1), (7, 21, 2), (7, 14, 1)}
    assert as_set(reports.tickets_by_month(deduped)) == {(2017, 1, 3), (2017, 2, 1), (2017, 7, 4), (2016, 5, 1)}
    shares = reports.code_hour_bin_share(timed).select("violation_code", "frequency", "share")
    assert sorted(map(tuple, shares.collect())) == [(7, 1, 0.5), (14, 1, 0.5), (21, 1, 0.5), (21, 3, 1.0), (36, 1, 0.5)]


def test_codes_by_place(base):
    assert as_set(reports.top_codes_by_state(base)) == {("NY", 21, 4), ("NY", 7, 1), ("NY", 14, 1), ("NJ", 36, 1), (None, None, 1)}
    every = {(14, 21, 2), (14, 7, 1), (14, 36, 1), (19, 14, 1), (19, 21, 1), (0, 21, 1), (None, None, 1)}
    assert as_set(reports.top_codes_every_precinct(base)) == every
    assert as_set(reports.top_codes_by_precinct(base)) == {r for r in every if r[0] != 0}
    assert as_set(reports.top_codes_by_precinct(base, [19, 0], k=1)) == {(19, 14, 1), (0, 21, 1)}
    charts = as_set(reports.chart_series(base))
    assert ("issuer_precincts", "14", 4, "4") in charts and ("codes_precinct_19", "21", 1, "1") in charts
    assert {c for c, *_ in charts} == {"violation_precincts", "issuer_precincts", "codes_precinct_14", "codes_precinct_19", "codes_precinct_null"}


def test_named_precincts(base):
    rows = {(r.issuer_precinct, r.violation_code): r for r in reports.named_precinct_report(base, [14, 77, 14]).collect()}
    assert {k: (r.frequency, r.code_rank, r.precinct_share) for k, r in rows.items()} == {
        (14, 21): (2, 1, 0.5), (14, 7): (1, 2, 0.25), (14, 36): (1, 3, 0.25)}
    assert rows[14, 21].elsewhere_share == 0.5 and rows[14, 7].elsewhere_share == 0
    only = reports.named_precinct_report(base.where("issuer_precinct = 14"), [14]).collect()
    assert all(r.elsewhere_share is None for r in only)


def test_clock_audits(base, timed, spark):
    assert as_set(audits.ambiguous_hour_audit(base)) == {(0, "PM", 1), (12, "AM", 1)}
    assert as_set(audits.pm_hour_audit(base)) == {(2, "PM", 1), (11, "PM", 1)}
    assert as_set(audits.hour_overflow_audit(base)) == {(1,)}
    assert as_set(audits.hour_domain_audit(timed)) == {(0,), (1,), (14,), (15,), (23,)}
    odd = base.unionByName(tickets(spark, [ticket(20, time="0143A\n"), ticket(21, time=None), ticket(22, time="0160A"), ticket(23, time="0143p")]))
    assert as_set(audits.invalid_clock_audit(odd)) == {
        ("well_formed", 4), ("hour_13_23", 1), ("zero_hour", 1), ("missing_token", 1), ("hour_over_23", 1), ("null", 1), ("minute_over_59", 1), ("other", 2)}


def test_enriched_and_previewed(base, timed, schedule):
    row = enrich_tickets(timed, schedule).where("summons_number = 1").first()
    assert (row.issue_year, row.issue_month, row.season, row.violation_hour) == (2017, 1, "Winter", 1)
    assert 55.0 in tuple(row)
    assert [r.summons_number for r in audits.preview_rows(base, 3).collect()] == [1, 2, 3]


def test_years_and_text_variants(deduped, spark):
    assert as_set(audits.issue_year_audit(deduped)) == {(2017, 8, True), (2016, 1, False)}
    odd = tickets(spark, [ticket(1, plate=" a "), ticket(2, plate=" a ", state="ny"), ticket(3)])
    assert as_set(audits.text_variant_audit(odd)) == {("plate_id", " a ", "A", 2), ("registration_state", "ny", "NY", 1)}


def test_duplicates(spark):
    raw = tickets(spark, [ticket(1), ticket(1), ticket(2), ticket(2, time=None), ticket(2, code=5), ticket(3)])
    assert as_set(audits.duplicate_summons_audit(raw)) == {(1, 2, 1), (2, 3, 3)}
    conflicts = dict(map(tuple, audits.duplicate_conflict_columns(raw).collect()))
    assert len(conflicts) == 9 and {c: n for c, n in conflicts.items() if n} == {"violation_time": 1, "violation_code": 1}


def test_state_repair_check_notices_a_faulty_repair(deduped):
    year = cleaning.tickets_in_year(deduped)
    good = cleaning.repair_registration_state(year)
    assert tuple(audits.state_repair_check(year, good).first()) == ("NY", 1, 0, 5, 6, 8, 8)
    lost = audits.state_repair_check(year, good.where("summons_number != 3")).first()
    assert lost.rows_before == 8 and lost.rows_after == 7
    assert audits.state_repair_check(year, year).first().sentinel_after == 1


def test_profile_shows_the_stored_columns(deduped):
    stored = deduped.withColumn("extra", F.lit(1.5))
    rows = table_profile(stored).collect()
    assert len(rows) == 11 and "extra" in {r.column_name for r in rows}


def test_vehicle_details_come_from_the_same_plate(spark):
    raw = tickets(spark, [
        ticket(1, " p ", "99", body="VAN", make=None), ticket(2, "P", "NJ", body="nan", make="FORD"), ticket(3, "P", "NY", body="VAN", make="BMW"),
        ticket(4, "BLANKPLATE", "99"), ticket(5, None, None), ticket(6, "Q", "99", make=" "),
    ])
    filled = fill_vehicle_details(raw)
    rows = {r.summons_number: (r.plate_id, r.registration_state, r.vehicle_body_type, r.vehicle_make) for r in filled.collect()}
    assert rows[1] == (" p ", "NJ", "VAN", "BMW") and rows[2] == ("P", "NJ", "VAN", "FORD")
    assert rows[4][1] == "99" and rows[5][1] is None and rows[6][1:] == ("99", "SUBN", " ") and len(rows) == 6
    assert as_set(fill_vehicle_details(filled)) == as_set(filled)
