"""The full report writes every report from one snapshot, equal to the standalone jobs."""

import os

from helpers import bag

from ticketlens.plans import jobs


def test_report_matches_jobs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    contents = {r.report: r for r in jobs.ticket_eda_report(spark, folder).collect()}
    assert len(contents) >= 50
    for name in ("top_codes_by_hour_bin", "cleaning_funnel", "fine_revenue_all_codes", "plate_ticket_history",
                 "tickets_by_state", "missing_value_audit"):
        written = spark.read.parquet(contents[name].path)
        assert contents[name].rows == written.count()
        assert bag(written.collect()) == bag(getattr(jobs, name)(spark, folder).collect()), name
