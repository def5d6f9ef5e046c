"""Alerts to plates with several tickets within a week, and the ticket table at earlier moments."""

import datetime as dt
import os
import random

import pytest
from helpers import as_set

from ticketlens.plans.deliveries import held_line_report
from ticketlens.plans.versions import tickets_as_of, version_history
from ticketlens.schema import FILE_LINE_SCHEMA, LINE_ARRIVAL_SCHEMA
from ticketlens.sources.delivered_lines import ticket_csv_ingest
from ticketlens.streaming import repeat_alerts

HEADER = "Summons Number,Plate ID,Issue Date,Violation Code"
START = dt.datetime(2017, 1, 2, 8)


def _deliveries():
    """Ten deliveries made up for the test; summons numbers repeat with other plates and dates."""
    rng, out = random.Random(5), []
    for n in range(10):
        rows = [f"{rng.randrange(60)},{rng.choice(('A', 'B', 'BLANKPLATE', ''))},2017-01-{rng.randrange(1, 29):02},21" for _ in range(9)]
        out.append([(f"f{n}.csv", i, START + dt.timedelta(days=n), line) for i, line in enumerate([HEADER, *rows], 1)])
    return out


def _expected(deliveries):
    first = {}
    for _, _, received, line in (row for rows in deliveries for row in rows[1:]):
        number, plate, day, _ = line.split(",")
        first.setdefault(number, (plate, received, dt.date.fromisoformat(day)))
    known = [t for t in first.values() if t[0] in ("A", "B")]
    out = set()
    for plate, now in {t[:2] for t in known}:
        days = [day for p, received, day in known if p == plate and received <= now]
        starts = {day - dt.timedelta(back) for p, received, day in known if (p, received) == (plate, now) for back in range(7)}
        most = max(sum(start <= day <= start + dt.timedelta(6) for day in days) for start in starts)
        if most >= 3:
            out.add((plate, now, most))
    return out


@pytest.mark.parametrize("order", ["arrival", "mixed"])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch, order, monkeypatch):
    deliveries = _deliveries()
    expected = _expected(deliveries)
    assert len(expected) > 5
    landing, root = os.path.join(scratch, order), os.path.join(scratch, order + "_log")
    arrived = deliveries if order == "arrival" else random.Random(1).sample(deliveries, 10)
    write = repeat_alerts.write_alerts

    def stopped(log, batch_id):
        raise RuntimeError("made up for the test: the stream stops after merging a batch")

    for n, part in enumerate((arrived[:4], arrived[4:6], arrived[6:])):
        spark.createDataFrame([row for rows in part for row in rows], FILE_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"d{n}"))
        if n == 1:
            monkeypatch.setattr(repeat_alerts, "write_alerts", stopped)
            with pytest.raises(Exception, match="made up for the test"):
                repeat_alerts.alert_until_caught_up(spark, os.path.join(landing, "d*"), root)
            monkeypatch.setattr(repeat_alerts, "write_alerts", write)
        found = repeat_alerts.alert_until_caught_up(spark, os.path.join(landing, "d*"), root)
    assert as_set(found) == expected


def test_earlier_moments_only_know_earlier_deliveries(spark):
    deliveries = _deliveries()
    history = lambda rows: version_history(ticket_csv_ingest(spark.createDataFrame([row for part in rows for row in part], FILE_LINE_SCHEMA)))
    moments = [(START + dt.timedelta(days=n)).replace(tzinfo=dt.timezone.utc) for n in (-1, 0, 4, 4, 99)]
    shown = tickets_as_of(history(deliveries), moments)
    for moment, known in zip(moments, (0, 1, 5, 5, 10)):
        now = shown.where(shown.as_of == moment).drop("as_of")
        if known:
            current = history(deliveries[:known]).where("is_current").select(now.columns)
            assert as_set(now) == as_set(current) and now.count() == current.count()
        else:
            assert now.count() == 0
    assert tickets_as_of(history(deliveries), []).count() == 0


def test_lines_without_their_header_are_reported(spark):
    t = lambda seconds: START + dt.timedelta(seconds=seconds)
    rows = [
        ("a.csv", 1, t(0), HEADER, "p1", t(50)), ("a.csv", 3, t(0), "1,A", "p2", t(10)),
        ("a.csv", 2, t(9), "", "p3", t(20.5)), ("b.csv", 5, t(0), "x", "p4", t(60)),
    ]
    found = held_line_report(spark.createDataFrame(rows, LINE_ARRIVAL_SCHEMA))
    assert {(r.file_name, r.line_number, r.line, r.waited_seconds) for r in found.collect()} == {("a.csv", 2, "", 39), ("b.csv", 5, "x", 0)}
