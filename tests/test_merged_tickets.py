"""Reports on merged equal tickets and on shared tables equal those on the whole ticket table."""

import datetime as dt
import os

from helpers import bag, ticket, tickets

from ticketlens.operators.ranking import merge_equal
from ticketlens.plans import eda_report, jobs, reports
from ticketlens.schema import FINE_SCHEDULE_SCHEMA


def _rows():
    times = ("0143A", "1215A", "0030P", "0530P", "1330P", "2500P", "-530A", "nan", None, "x")
    rows = [
        ticket(i, f"P{i % 7}", ("NY", "99", "NJ", None)[i % 4], dt.date(2017, 1 + i % 12, 1 + i % 3), (21, 38, 14, None, 7)[i % 5],
               ("SUBN", " subn", None)[i % 3], iprec=(14, 0, 19, 1)[i % 4], vprec=(14, 0, None)[i % 3], time=times[i % 10])
        for i in range(120)
    ]
    rows += [ticket(500, None), ticket(501, "BLANKPLATE"), ticket(502, date=dt.date(2016, 5, 1)), ticket(503, date=None)]
    return rows + rows[:5] + [ticket(7, "OTHER"), ticket(8, None, None, None, None)]


def test_merged_tickets_are_few_and_count_alike(spark):
    rows = tickets(spark, [ticket(i, f"P{i}", code=i % 3, iprec=i % 2) for i in range(300)])
    merged = merge_equal(rows, eda_report.CODE_COLUMNS)
    assert merged.count() == 6
    assert bag(reports.top_codes_every_precinct(merged).collect()) == bag(reports.top_codes_every_precinct(rows).collect())
    assert bag(merge_equal(merged, ("violation_code",)).collect()) == [(0, 100), (1, 100), (2, 100)]


#: Some reports of each shared table.
SHARED = ("duplicate_summons_audit", "duplicate_conflict_columns", "hour_overflow_audit", "pm_hour_audit", "top_codes_by_precinct",
          "daily_ticket_counts", "revenue_by_season", "repeat_offender_plates", "approx_top_plates")


def test_reports_from_shared_tables_equal_their_own_jobs(spark, scratch):
    tickets(spark, _rows()).write.parquet(os.path.join(scratch, "parking_tickets.parquet"))
    fines = [tuple({"violation_code": c}.get(f.name, "made up" if f.dataType.simpleString() == "string" else c * 2) for f in FINE_SCHEDULE_SCHEMA) for c in (21, 38)]
    spark.createDataFrame(fines, FINE_SCHEDULE_SCHEMA).write.parquet(os.path.join(scratch, "fine_schedule.parquet"))
    contents = {r.report: r for r in jobs.ticket_eda_report(spark, scratch).collect()}
    assert len(contents) == 54
    for name in SHARED:
        written, expected = spark.read.parquet(contents[name].path), getattr(jobs, name)(spark, scratch)
        assert written.dtypes == expected.dtypes, name
        assert bag(written.collect()) == bag(expected.collect()), name
