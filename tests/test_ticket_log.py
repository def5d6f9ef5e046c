"""First-arrival loading: batch runs, restarts and streaming all give the same table."""

import datetime as dt
import os

import pytest
from helpers import bag
from pyspark.sql import functions as F

from ticketlens.plans.incremental import load_all, load_deliveries
from ticketlens.plans.ticket_log import LOG_COLUMNS, TicketLog
from ticketlens.schema import FILE_LINE_SCHEMA
from ticketlens.sources.delivered_lines import ticket_csv_ingest
from ticketlens.streaming import ticket_stream

HEADER = ("Summons Number,Plate ID,Registration State,Issue Date,Violation Code,Vehicle Body Type,"
          "Vehicle Make,Violation Precinct,Issuer Precinct,Violation Time")


def _delivery(name, day, hour, body):
    received = dt.datetime(2017, 1, day, hour, 0, 0)
    return [(name, i, received, line) for i, line in enumerate([HEADER] + body, start=1)]


# Deliveries made up for the test: repeats, amendments, a re-delivery and a late ticket.
DELIVERIES = [
    _delivery("f1.csv", 2, 8, ["1,A,NY,2017-01-01,21,S,T,1,1,0100A", "2,B,NJ,2017-01-01,36,S,T,1,1,0200P",
                               "1,A,NY,2017-01-01,38,S,T,1,1,0100A"]),
    _delivery("f2.csv", 3, 8, ["3,C,NY,2016-03-01,21,S,T,1,1,1100A", "2,B,NJ,2017-01-01,14,S,T,1,1,0900P",
                               "bad,line"]),
    _delivery("f1.csv", 4, 8, ["1,A,NY,2017-01-01,99,S,T,1,1,0100A", "4,D,PA,2017-01-03,21,S,T,1,1,1230A"]),
    _delivery("f3.csv", 5, 8, ["5,E,NY,,7,S,T,1,1,nan", "4,D,PA,2017-01-03,7,S,T,1,1,1230A"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([row for d in DELIVERIES for row in d], FILE_LINE_SCHEMA)


def _first_arrivals(spark, lines):
    """Brute force: the earliest accepted line of every summons number."""
    accepted = ticket_csv_ingest(lines).collect()
    best = {}
    for r in accepted:
        key = (r.received_at, r.file_name, r.line_number)
        if r.summons_number not in best or key < best[r.summons_number][0]:
            best[r.summons_number] = (key, tuple(r[c] for c in LOG_COLUMNS))
    return bag(v[1] for v in best.values())


def test_one_run_matches_brute_force(spark, lines, scratch):
    log = load_all(spark, lines, os.path.join(scratch, "one"), runs=1)
    assert bag(log.tickets().select(*LOG_COLUMNS).collect()) == _first_arrivals(spark, lines)
    codes = {r.violation_code: r.tickets for r in log.counts("violation_code").collect()}
    assert codes == {21: 3, 36: 1, 7: 1}


def test_batching_and_reruns_do_not_matter(spark, lines, scratch):
    one = load_all(spark, lines, os.path.join(scratch, "one"), runs=1).tickets()
    many_root = os.path.join(scratch, "many")
    many = load_all(spark, lines, many_root, runs=4)
    assert load_deliveries(spark, lines, many_root) == 0
    assert bag(many.tickets().collect()) == bag(one.collect())
    assert many.deliveries().count() == 4


def test_out_of_order_arrival_replaces_and_recounts(spark, lines, scratch):
    root = os.path.join(scratch, "reverse")
    log = TicketLog(spark, root)
    late_first = lines.where(F.col("received_at") >= dt.datetime(2017, 1, 4))
    log.merge(late_first, 0)
    log.merge(lines.where(F.col("received_at") < dt.datetime(2017, 1, 4)), 1)
    assert log.tickets().columns == list(LOG_COLUMNS)
    assert bag(log.tickets().collect()) == _first_arrivals(spark, lines)
    by_code = bag(log.counts("violation_code").collect())
    direct = bag(log.tickets().groupBy("violation_code").agg(F.count(F.lit(1)).alias("tickets")).collect())
    assert by_code == direct


def test_replayed_batch_is_not_counted_twice(spark, lines, scratch):
    root = os.path.join(scratch, "replay")
    log = TicketLog(spark, root)
    assert log.merge(lines, 0)
    assert not log.merge(lines, 0)
    assert bag(log.tickets().select(*LOG_COLUMNS).collect()) == _first_arrivals(spark, lines)
    assert sum(r.tickets for r in log.counts("issue_date").collect()) == log.tickets().count()


def test_uncommitted_batch_is_redone(spark, lines, scratch):
    root = os.path.join(scratch, "crash")
    log = TicketLog(spark, root)
    log.merge(lines.where(F.col("file_name") == "f3.csv"), 0)
    # Simulate a run that died after writing its rows but before its commit mark.
    import shutil
    shutil.rmtree(os.path.join(root, "deliveries", "batch=0"))
    assert log.next_batch_id() == 0
    assert log.tickets().count() == 0
    load_all(spark, lines, root, runs=1)
    assert bag(log.tickets().select(*LOG_COLUMNS).collect()) == _first_arrivals(spark, lines)


def test_stream_with_restart_matches_batch(spark, lines, scratch):
    landing = os.path.join(scratch, "landing")

    def deliver(i):
        d = DELIVERIES[i]
        spark.createDataFrame(d, FILE_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"d{i}"))

    source = os.path.join(landing, "d*")
    root = os.path.join(scratch, "stream")
    # The first run sees two deliveries one file at a time and stops; the second
    # run starts after two more have landed and must resume, not start over.
    deliver(0)
    deliver(1)
    ticket_stream.run_until_caught_up(spark, source, root, max_files_per_trigger=1)
    deliver(2)
    deliver(3)
    log = ticket_stream.run_until_caught_up(spark, source, root, max_files_per_trigger=1)
    assert log.deliveries().select("batch").distinct().count() == 4
    assert bag(log.tickets().select(*LOG_COLUMNS).collect()) == _first_arrivals(spark, lines)
    counted = bag(ticket_stream.streaming_code_counts(log).collect())
    direct = bag(log.tickets().groupBy("violation_code").agg(F.count(F.lit(1)).alias("tickets")).collect())
    assert counted == direct
    assert sum(r.tickets for r in ticket_stream.streaming_daily_ticket_counts(log).collect()) == 5


def test_stored_lines_stream_equals_incremental_load(spark, data_dir):
    from ticketlens.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    lines = spark.read.parquet(os.path.join(folder, "ticket_file_lines.parquet"))
    expected = _first_arrivals(spark, lines)
    assert bag(jobs.incremental_ticket_load(spark, folder).collect()) == expected
    assert bag(jobs.ticket_stream_ingest(spark, folder).collect()) == expected
    table = jobs.incremental_ticket_load(spark, folder)
    by_date = bag(table.groupBy("issue_date").agg(F.count(F.lit(1)).alias("tickets")).collect())
    assert bag(jobs.streaming_daily_ticket_counts(spark, folder).collect()) == by_date


def test_stream_of_landed_csv_files(spark, scratch):
    from ticketlens.sources.csv_files import delivered_lines_from_files

    landing = os.path.join(scratch, "csv_landing")
    os.makedirs(landing)

    def land(i):
        d = DELIVERIES[i]
        # One landed file per delivery; later deliveries of the same file name land under a new path.
        with open(os.path.join(landing, f"{i}_{d[0][0]}"), "w") as f:
            f.write("\n".join(row[3] for row in d) + "\n")
        os.utime(os.path.join(landing, f"{i}_{d[0][0]}"), (1_500_000_000 + i * 86400,) * 2)

    root = os.path.join(scratch, "csv_stream")
    land(0)
    land(1)
    ticket_stream.run_until_caught_up(spark, landing, root, max_files_per_trigger=1, source_format="text")
    land(2)
    land(3)
    log = ticket_stream.run_until_caught_up(spark, landing, root, max_files_per_trigger=1, source_format="text")
    expected = _first_arrivals(spark, delivered_lines_from_files(spark, landing))
    assert bag(log.tickets().select(*LOG_COLUMNS).collect()) == expected
    assert len(expected) == 5
