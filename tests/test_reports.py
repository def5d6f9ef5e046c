"""Rankings, seasons and revenue on small hand-built tables."""

import datetime as dt

from helpers import ticket, tickets
from pyspark.sql import functions as F

from ticketlens.functions.calendar import season
from ticketlens.operators.ranking import top_k, top_n_per_group
from ticketlens.plans import cleaning, reports, revenue


def _codes(spark, counts: dict):
    rows, i = [], 0
    for code, n in counts.items():
        for _ in range(n):
            rows.append(ticket(i, code=code))
            i += 1
    return tickets(spark, rows)


def test_top_k_ties_go_to_smaller_value_null_last(spark):
    df = _codes(spark, {5: 3, 2: 3, None: 3, 9: 1})
    got = [tuple(r) for r in top_k(df, "violation_code", 3).collect()]
    assert got == [(2, 3), (5, 3), (None, 3)]


def test_top_n_with_and_without_ties(spark):
    df = _codes(spark, {1: 5, 2: 5, 3: 4, 4: 3, 5: 2}).withColumn("g", F.lit("x"))
    with_ties = {r.violation_code for r in top_n_per_group(df, "g", "violation_code", 3, with_ties=True).collect()}
    without = {r.violation_code for r in top_n_per_group(df, "g", "violation_code", 3).collect()}
    assert with_ties == {1, 2, 3, 4}
    assert without == {1, 2, 3}


def test_excluded_precinct_by_value(spark):
    rows = [ticket(i, vprec=p) for i, p in enumerate([7] * 5 + [0] * 4 + [9] * 3 + [None] * 1)]
    got = [tuple(r) for r in reports.top_violation_precincts(tickets(spark, rows), 5).collect()]
    assert got == [(7, 5), (9, 3), (None, 1)]


def test_seasons(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12, None]
    df = spark.createDataFrame([(m,) for m in months], "m int")
    got = [r[0] for r in df.select(season("m")).collect()]
    assert got == ["Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall", "Winter", None]


def test_flagship_keeps_ties_and_null_bin(spark):
    rows = []
    i = 0
    for time, code, n in [("0143A", 1, 3), ("0143A", 2, 3), ("0143A", 3, 2), ("0143A", 4, 1), ("0143A", 5, 1),
                          ("-130A", 7, 2)]:
        for _ in range(n):
            rows.append(ticket(i, code=code, time=time))
            i += 1
    timed = cleaning.timed_tickets(tickets(spark, rows))
    got = {(r.hour_bin, r.violation_code, r.frequency) for r in reports.top_codes_by_hour_bin(timed).collect()}
    assert got == {("0_3", 1, 3), ("0_3", 2, 3), ("0_3", 3, 2), ("0_3", 4, 1), ("0_3", 5, 1), (None, 7, 2)}


def test_revenue_example(spark):
    schedule = spark.createDataFrame(
        [(21, "A", 65, 45), (36, "B", 50, 50), (38, "C", 65, None), (99, "D", None, None)],
        "violation_code int, description string, fine_central_zone int, fine_other_areas int",
    )
    df = tickets(spark, [ticket(1, code=21), ticket(2, code=21), ticket(3, code=36), ticket(4, code=14),
                         ticket(5, code=38), ticket(6, code=99), ticket(7, code=None)])
    fines = {r.violation_code: r.fine for r in revenue.fine_revenue_all_codes(df, schedule).collect()}
    assert fines == {21: 55.0, 36: 50.0, 14: None, 38: 65.0, 99: None, None: None}
    unpriced = {(r.violation_code, r.reason, r.tickets) for r in revenue.unpriced_codes_audit(df, schedule).collect()}
    assert unpriced == {(14, "no_schedule_row", 1), (99, "no_amount", 1), (None, "no_schedule_row", 1)}
    by_season = revenue.revenue_by(reports.with_season(df), schedule, "season").first()
    assert (by_season.tickets, by_season.priced_tickets, by_season.total_fine) == (7, 4, 225.0)


def test_codes_common_to_precincts(spark):
    top = spark.createDataFrame(
        [(1, 10, 5), (1, 11, 4), (2, 10, 3), (2, 12, 2), (None, 10, 1), (None, 11, 1)],
        "issuer_precinct int, violation_code int, frequency bigint",
    )
    got = [tuple(r) for r in reports.codes_common_to_precincts(top).collect()]
    assert got == [(10, 9)]


def test_daily_running_total(spark):
    df = tickets(spark, [ticket(i, date=dt.date(2017, 1, 1 + i % 3)) for i in range(7)])
    rows = reports.daily_ticket_counts(df).orderBy("issue_date").collect()
    assert [r.running_tickets for r in rows] == [3, 5, 7]


def test_explicit_fine_mapping(spark):
    # Codes 21, 21, 36, 14 priced with a typed-in schedule; 14 is not in it.
    df = tickets(spark, [ticket(1, code=21), ticket(2, code=21), ticket(3, code=36), ticket(4, code=14)])
    fines = revenue.ticket_fines(df, k=3, fines={21: 55, 36: 50, 38: 50})
    totals = {r.violation_code: r.total_fine for r in revenue.fine_revenue(fines).collect()}
    assert totals == {21: 110.0, 36: 50.0, 14: None}
