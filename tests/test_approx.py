"""Approximate plate statistics stay within their error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from ticketlens.plans import cleaning, jobs
from ticketlens.sources.tables import read_tickets


def test_distinct_plates_by_state_within_5_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {r[0]: r[1] for r in jobs.approx_distinct_plates_by_state(spark, folder).collect()}
    deduped = cleaning.dedup_tickets(read_tickets(spark, folder))
    exact = {r[0]: r[1] for r in deduped.groupBy("registration_state")
             .agg(F.count_distinct("plate_id")).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n
