"""Deliveries that arrive in pieces, damaged or twice, and changes to the stored table between batches."""

import datetime as dt
import glob
import os
import shutil

from helpers import as_set, bag, ticket, tickets
from pyspark.sql import functions as F

from ticketlens.plans.incremental import load_all, load_deliveries
from ticketlens.plans.ticket_log import LOG_COLUMNS, TicketLog
from ticketlens.plans.versions import extend_history, version_history
from ticketlens.schema import FILE_LINE_SCHEMA
from ticketlens.sources.csv_files import read_ticket_csv
from ticketlens.sources.delivered_lines import classify_lines, ticket_csv_ingest
from ticketlens.streaming import ticket_stream

HEADER = ("Summons Number,Plate ID,Registration State,Issue Date,Violation Code,Vehicle Body Type,"
          "Vehicle Make,Violation Precinct,Issuer Precinct,Violation Time")
T1, T2 = dt.datetime(2017, 1, 2, 8), dt.datetime(2017, 1, 3, 8)


def _line(n, code=21, plate="A"):
    return f"{n},{plate},NY,2017-01-01,{code},S,T,1,1,0100A"


def _lines(spark, name, received, texts):
    return spark.createDataFrame([(name, i, received, t) for i, t in enumerate(texts, 1)], FILE_LINE_SCHEMA)


def test_a_delivery_spread_over_batches_in_either_order(spark, scratch):
    whole = _lines(spark, "f.csv", T1, [HEADER, _line(1), _line(2), "bad", "", _line(3)])
    expected = as_set(load_all(spark, whole, os.path.join(scratch, "all")).tickets())
    assert len(expected) == 3
    for order in (("a", "b"), ("b", "a")):
        landing = os.path.join(scratch, "".join(order))
        parts = {"a": whole.where("line_number <= 2"), "b": whole.where("line_number > 2")}
        root = landing + "_log"
        for i, part in enumerate(order):
            parts[part].coalesce(1).write.parquet(os.path.join(landing, f"d{i}"))
            log = ticket_stream.run_until_caught_up(spark, os.path.join(landing, "d*"), root, max_files_per_trigger=1)
        assert as_set(log.tickets()) == expected
        assert log.waiting().count() == 0
        assert as_set(ticket_stream.streaming_quarantine_counts(log)) == {("field_count", 1)}
        assert as_set(ticket_stream.streaming_code_counts(log)) == {(21, 3)}


def test_lines_that_land_later_are_loaded_and_replays_count_once(spark, scratch):
    lines = _lines(spark, "f.csv", T1, [HEADER, _line(1), "bad", _line(2)])
    root = os.path.join(scratch, "late")
    assert load_deliveries(spark, lines.where("line_number < 4"), root) == 1
    assert load_deliveries(spark, lines, root) == 1
    assert load_deliveries(spark, lines, root) == 0
    log = TicketLog(spark, root)
    log.merge(lines, log.next_batch_id())
    assert {r.summons_number for r in log.tickets().collect()} == {1, 2}
    assert as_set(ticket_stream.streaming_quarantine_counts(log)) == {("field_count", 1)}
    accounted = log.tickets().count() + log.quarantine().count() + 1  # and the header
    assert accounted == lines.count()


def test_odd_lines(spark):
    # a very long quoted field, a doubled carriage return and a number followed by one, all made up
    long = '"' + 'x""' * 170_000 + '"'
    lines = _lines(spark, "f.csv", T1, [HEADER, _line(1, plate=long), _line(2) + "\r\r", "3\r" + _line(3)[1:]])
    headless = _lines(spark, "g.csv", T1, ["x", _line(4)]).where("line_number > 1")
    rows = {(r.file_name, r.line_number): r for r in classify_lines(lines.unionByName(headless)).collect()}
    assert rows["f.csv", 2].status == "accepted" and len(rows["f.csv", 2].plate_id) == 340_000
    assert rows["f.csv", 3].violation_time == "0100A\r"
    assert rows["f.csv", 4].reason == "bad_summons"
    assert rows["g.csv", 2].reason == "missing_header"


def test_hand_written_csv_with_doubled_quotes(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as file:
        file.write(HEADER + '\n7,"say ""hi"", you",NY,2017-01-01,21,S,"a,b",1,2,0100A\n')
    row = read_ticket_csv(spark, path).first()
    assert (row.plate_id, row.vehicle_make, row.issuer_precinct) == ('say "hi", you', "a,b", 2)


def test_compaction_changes_no_row(spark, scratch):
    root = os.path.join(scratch, "compact")
    log = TicketLog(spark, root)
    assert not log.compact()
    late = _lines(spark, "b.csv", T2, [HEADER, _line(1, 99), _line(5)])
    early = _lines(spark, "a.csv", T1, [HEADER, _line(1, 14), _line(6)])
    log.merge(late, 0)
    log.merge(_lines(spark, "c.csv", T2, [HEADER, _line(7)]), 1)
    ticket_files = lambda: [f for f in log.tickets().inputFiles() if "/tickets/" in f]
    before, files = as_set(log.tickets()), len(ticket_files())
    assert log.compact() and not log.compact()
    assert as_set(log.tickets()) == before and 1 == len(ticket_files()) < files
    assert len(log.superseded()) == 2 * 7 and all(glob.glob(p) for p in log.superseded())
    log.merge(early, 2)  # replaces a row of the compacted files
    again = load_all(spark, late.unionByName(early).unionByName(_lines(spark, "c.csv", T2, [HEADER, _line(7)])), os.path.join(scratch, "once"))
    for _ in range(2):
        assert as_set(log.tickets()) == as_set(again.tickets())
        log.compact()


def test_readers_need_no_file_from_before_a_compaction(spark, scratch):
    whole = _lines(spark, "f.csv", T1, [HEADER, _line(1), "bad", _line(2), _line(3)])
    orphan = _lines(spark, "g.csv", T2, [HEADER, _line(8), _line(9)])
    once = load_all(spark, whole.unionByName(orphan), os.path.join(scratch, "once"))
    log = TicketLog(spark, os.path.join(scratch, "log"))
    log.load_dump(tickets(spark, [ticket(4, code=5)]))
    log.merge(_lines(spark, "h.csv", T2, [HEADER, _line(1, 99)]), 1)  # replaced by the next batch
    log.merge(whole.where("line_number < 4"), 2)
    log.merge(orphan.where("line_number > 1"), 3)
    state = lambda: [as_set(x) for x in (log.tickets(), log.quarantine(), log.waiting(), log.deliveries(), log.counts("issue_date"))]
    before = state()
    assert len(before[2]) == 2 and log.compact()
    for path in log.superseded():  # what an operator does after a compaction; the folders are the test's own
        shutil.rmtree(path)
    assert state() == before
    assert not log.merge(whole, 2) and log.next_batch_id() == 4
    log.merge(whole.where("line_number >= 4"), 4)
    log.merge(orphan.where("line_number = 1"), 5)
    for _ in range(2):
        assert as_set(log.tickets().where("received_at IS NOT NULL")) == as_set(once.tickets())
        assert as_set(log.counts("violation_code")) == {(5, 1), (21, 5)}
        assert log.waiting().count() == 0 and log.quarantine().count() == 1
        log.compact()


def test_rows_of_a_dump_stay_whatever_is_delivered(spark, scratch):
    dump = tickets(spark, [ticket(1, code=5), ticket(2, code=5)])
    lines = _lines(spark, "f.csv", T1, [HEADER, _line(1), _line(3)])
    for first in ("dump", "lines"):
        log = TicketLog(spark, os.path.join(scratch, first))
        if first == "lines":
            load_all(spark, lines, log.root)
        assert log.load_dump(dump) and not log.load_dump(dump)
        load_all(spark, lines, log.root)
        assert {(r.summons_number, r.violation_code, r.file_name) for r in log.tickets().collect()} == {(1, 5, None), (2, 5, None), (3, 21, "f.csv")}
        assert as_set(log.counts("violation_code")) == {(5, 2), (21, 1)}


def test_versions_of_amended_tickets(spark):
    lines = [
        _lines(spark, "a.csv", T1, [HEADER, _line(1), _line(1, 14), _line(2)]),
        _lines(spark, "b.csv", T2, [HEADER, _line(1, 14), _line(2, 36)]),
        _lines(spark, "a.csv", T2 + dt.timedelta(1), [HEADER, _line(1), _line(1, 14), _line(2)]),  # delivered again
    ]
    accepted = [ticket_csv_ingest(x) for x in lines]
    everything = accepted[0].unionByName(accepted[1]).unionByName(accepted[2])
    history = version_history(everything)
    found = {(r.summons_number, r.version): (r.violation_code, r.valid_from, r.valid_to, r.is_current) for r in history.collect()}
    assert found == {(1, 1): (21, T1, T1, False), (1, 2): (14, T1, None, True), (2, 1): (21, T1, T2, False), (2, 2): (36, T2, None, True)}
    later = accepted[1].unionByName(accepted[2])
    assert bag(extend_history(version_history(accepted[0]), accepted[0], later).collect()) == bag(history.collect())
    assert set(LOG_COLUMNS) >= {"received_at"} and history.where(F.col("valid_to") < F.col("valid_from")).count() == 0
