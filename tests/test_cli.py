"""The command line runs a named job and writes its result."""

import os

from helpers import bag

from ticketlens.__main__ import available_jobs, main
from ticketlens.plans import jobs


def test_every_job_is_available():
    names = set(available_jobs())
    assert {"top_codes_by_hour_bin", "clean_tickets", "ticket_stream_ingest"} <= names
    assert not any(n.startswith("_") for n in names)


def test_writes_result(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "flagship")
    assert main(["top_codes_by_hour_bin", folder, "--out", out]) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(jobs.top_codes_by_hour_bin(spark, folder).collect())
