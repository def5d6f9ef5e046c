"""Cleaning stages on small hand-built tables, including odd rows."""

import datetime as dt

from helpers import as_set, ticket, tickets

from ticketlens.operators.dedup import dedup_by_key
from ticketlens.plans import audits, cleaning


def test_survivor_is_first_by_payload_with_nulls_last(spark):
    df = tickets(spark, [
        ticket(1, plate=None),
        ticket(1, plate="b"),
        ticket(1, plate="B"),  # upper case sorts before lower case by code point
        ticket(2, plate="X", state=None),
        ticket(2, plate="X", state="NY"),
        ticket(3), ticket(3),  # exact repeat
    ])
    out = {r.summons_number: r for r in cleaning.dedup_tickets(df).collect()}
    assert out[1].plate_id == "B"
    assert out[2].registration_state == "NY"
    assert len(out) == 3


def test_dedup_is_idempotent_and_partition_blind(spark):
    rows = [ticket(i % 7, plate=f"p{i % 3}", code=i % 5) for i in range(60)]
    df = tickets(spark, rows)
    once = cleaning.dedup_tickets(df)
    assert as_set(cleaning.dedup_tickets(once)) == as_set(once)
    assert as_set(cleaning.dedup_tickets(df.repartition(5))) == as_set(once)
    assert as_set(once) <= {tuple(r) for r in rows}


def test_hot_key_collapses(spark):
    # One summons number holds most rows; the survivor is still the first by payload.
    rows = [ticket(7, plate=f"p{i:04d}") for i in range(500)] + [ticket(8)]
    out = {r.summons_number: r.plate_id for r in cleaning.dedup_tickets(tickets(spark, rows).repartition(6)).collect()}
    assert out == {7: "p0000", 8: "P1"}


def test_dedup_with_narrow_order(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 2, "b"), (2, None, "c"), (2, 5, "d")], "k int, o int, v string")
    out = {r.k: r.v for r in dedup_by_key(df, "k", order_by=["o"]).collect()}
    assert out == {1: "b", 2: "d"}


def test_dedup_comes_before_year_filter(spark):
    df = tickets(spark, [ticket(1, date=dt.date(2016, 12, 31)), ticket(1, date=dt.date(2017, 1, 1))])
    assert cleaning.tickets_in_year(cleaning.dedup_tickets(df)).count() == 0


def test_year_edges(spark):
    dates = [dt.date(2016, 12, 31), dt.date(2017, 1, 1), dt.date(2017, 12, 31), dt.date(2018, 1, 1), None]
    df = tickets(spark, [ticket(i, date=d) for i, d in enumerate(dates)])
    kept = {r.issue_date for r in cleaning.tickets_in_year(df).collect()}
    assert kept == {dt.date(2017, 1, 1), dt.date(2017, 12, 31)}


def test_commonest_state_ignores_sentinel_and_null(spark):
    states = ["99"] * 3 + ["NY"] * 2 + ["NJ"] * 2 + [None]
    df = tickets(spark, [ticket(i, state=s) for i, s in enumerate(states)])
    repaired = cleaning.repair_registration_state(df)
    counts = {r[0]: r[1] for r in repaired.groupBy("registration_state").count().collect()}
    assert counts == {"NJ": 5, "NY": 2, None: 1}


def test_sentinel_stays_without_real_state(spark):
    df = tickets(spark, [ticket(1, state="99"), ticket(2, state=None)])
    assert {r[0] for r in cleaning.repair_registration_state(df).select("registration_state").collect()} == {"99", None}


def test_sentinel_match_is_exact(spark):
    df = tickets(spark, [ticket(1, state=" 99"), ticket(2, state="99"), ticket(3, state="ny"),
                         ticket(4, state="NJ"), ticket(5, state="NJ")])
    out = dict(cleaning.repair_registration_state(df).select("summons_number", "registration_state").collect())
    assert out == {1: " 99", 2: "NJ", 3: "ny", 4: "NJ", 5: "NJ"}


def test_state_tie_goes_to_smallest_code_point(spark):
    df = tickets(spark, [ticket(1, state="ny"), ticket(2, state="NY"), ticket(3, state="99")])
    out = dict(cleaning.repair_registration_state(df).select("summons_number", "registration_state").collect())
    assert out[3] == "NY"


def test_state_repair_check_conserves(spark):
    states = ["99", "99", "NY", "NY", "NY", "NJ", None]
    df = tickets(spark, [ticket(i, state=s) for i, s in enumerate(states)])
    r = audits.state_repair_check(df, cleaning.repair_registration_state(df)).first()
    assert r.replacement_state == "NY"
    assert (r.sentinel_before, r.sentinel_after) == (2, 0)
    assert r.replacement_after == r.replacement_before + r.sentinel_before
    assert r.rows_before == r.rows_after == 7


def test_missing_values_with_tokens(spark):
    df = tickets(spark, [ticket(1, plate="x"), ticket(2, plate="nan"), ticket(3, plate=None)])
    plain = audits.missing_value_audit(df).first()
    tokens = audits.missing_value_audit(df, tokens=("nan",)).first()
    assert (plain.row_cnt, plain.plate_id_null_count) == (3, 1)
    assert tokens.plate_id_null_count == 2
    assert tokens.violation_code_null_count == 0


def test_empty_table(spark):
    df = tickets(spark, [])
    funnel = audits.cleaning_funnel(df).first()
    assert tuple(funnel) == (0, 0, 0, 0)
    assert audits.missing_value_audit(df).first().row_cnt == 0
    assert audits.hour_overflow_audit(df).first().records == 0
    assert cleaning.clean_tickets(df).count() == 0


def test_funnel_matches_stage_counts(spark):
    rows = [ticket(i % 9, date=dt.date(2016 + i % 3, 1 + i % 12, 1), time=["0143A", "nan", None][i % 3])
            for i in range(40)]
    df = tickets(spark, rows)
    f = audits.cleaning_funnel(df).first()
    assert f.raw_rows == 40
    assert f.deduped_rows == cleaning.dedup_tickets(df).count()
    assert f.in_year_rows == cleaning.tickets_in_year(cleaning.dedup_tickets(df)).count()
    assert f.timed_rows == cleaning.clean_tickets(df).count()


def test_clean_violation_time_keeps_suffix(spark):
    df = tickets(spark, [ticket(1, time="0143A"), ticket(2, time="nan"), ticket(3, time=None)])
    out = cleaning.clean_tickets(df).select("summons_number", "violation_time", "violation_hour").collect()
    assert [tuple(r) for r in out] == [(1, "0143AM", 1)]
