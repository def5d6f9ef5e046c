"""Parsing delivered CSV lines: hand-made deliveries and a brute-force check on stored lines."""

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from ticketlens.plans.deliveries import file_delivery_audit, late_ticket_audit
from ticketlens.schema import FILE_LINE_SCHEMA, TICKET_COLUMNS
from ticketlens.sources.delivered_lines import classify_lines
from ticketlens.sources.tables import read_file_lines

HEADER = ("Summons Number,Plate ID,Registration State,Issue Date,Violation Code,Vehicle Body Type,"
          "Vehicle Make,Violation Precinct,Issuer Precinct,Violation Time")
T0 = dt.datetime(2017, 3, 1, 12, 0, 0)


def _lines(spark, deliveries):
    rows = []
    for (name, received), lines in deliveries.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, received, line))
    return spark.createDataFrame(rows, FILE_LINE_SCHEMA)


@pytest.fixture(scope="module")
def classified(spark):
    # Deliveries made up for the test, with the kinds of dirt real files carry.
    deliveries = {
        ("a.csv", T0): [
            HEADER + "\r",
            '1000000001,ABC1234,NY,2017-02-27,21,SUBN,"MERC, BENZ",14,14,0143A\r',
            "1000000002,,NJ,2017-02-30,XX,VAN,FORD,0,-3,nan",
            "",
            "\r",
            HEADER,
            "1000000003,P,NY,2017-02-01,21,SUBN,FORD,1,1",
            "N/A,P,NY,2017-02-01,21,SUBN,FORD,1,1,0100P",
            ',P,NY,2017-02-01,21,SUBN,FORD,1,1,0100P',
            '1000000004,"say ""hi""",ny ,13/05/2017,7,4DSD,ME/BE,99999999999,5,1230P',
        ],
        ("b.csv", T0 + dt.timedelta(days=1)): [
            " violation time , SUMMONS NUMBER,Issue Date",
            "0900A,1000000005,2016-12-01",
        ],
        ("c.csv", T0): [
            "Plate ID,plate id,Summons Number",
            "X,Y,1000000006",
            "",
        ],
    }
    out = classify_lines(_lines(spark, deliveries)).collect()
    return {(r.file_name, r.line_number): r for r in out}


def test_statuses(classified):
    status = {k: (r.status, r.reason) for k, r in classified.items()}
    assert status[("a.csv", 1)] == ("skipped", None)
    assert status[("a.csv", 2)] == ("accepted", None)
    assert status[("a.csv", 3)] == ("accepted", None)
    assert status[("a.csv", 4)] == ("skipped", None)
    assert status[("a.csv", 5)] == ("skipped", None)
    assert status[("a.csv", 6)] == ("skipped", None)
    assert status[("a.csv", 7)] == ("quarantined", "field_count")
    assert status[("a.csv", 8)] == ("quarantined", "bad_summons")
    assert status[("a.csv", 9)] == ("quarantined", "bad_summons")
    assert status[("a.csv", 10)] == ("accepted", None)
    assert status[("b.csv", 2)] == ("accepted", None)
    assert status[("c.csv", 2)] == ("quarantined", "header_collision")
    assert status[("c.csv", 3)] == ("skipped", None)


def test_typed_values(classified):
    r = classified[("a.csv", 2)]
    assert (r.summons_number, r.vehicle_make, r.issue_date, r.violation_time) == (
        1000000001, "MERC, BENZ", dt.date(2017, 2, 27), "0143A")
    r = classified[("a.csv", 3)]
    assert (r.plate_id, r.issue_date, r.violation_code, r.issuer_precinct, r.violation_time) == (
        None, None, None, -3, "nan")
    r = classified[("a.csv", 10)]
    assert (r.plate_id, r.registration_state, r.issue_date, r.violation_precinct) == ('say "hi"', "ny ", None, None)


def test_reordered_header(classified):
    r = classified[("b.csv", 2)]
    assert (r.summons_number, r.violation_time, r.issue_date, r.plate_id) == (
        1000000005, "0900A", dt.date(2016, 12, 1), None)


def test_every_line_accounted_once(spark, data_dir):
    lines = read_file_lines(spark, f"{data_dir}/sf0.001")
    audit = file_delivery_audit(lines).collect()
    assert sum(r.total_lines for r in audit) == lines.count()
    for r in audit:
        assert r.accepted_lines + r.quarantined_lines + r.skipped_lines == r.total_lines


def _strip_cr(text):
    return text[:-1] if text.endswith("\r") else text


def _brute_force(rows):
    """Python's csv module applied delivery by delivery."""
    by_delivery = defaultdict(list)
    for r in rows:
        by_delivery[(r[0], r[2])].append(r)
    out = {}
    for lines in by_delivery.values():
        lines.sort(key=lambda r: r[1])
        head = _strip_cr(next(r for r in lines if r[1] == 1)[3])
        names = [n.strip(" ").replace(" ", "_").lower() for n in next(csv.reader([head]))]
        collide = len(set(names)) < len(names)
        for r in lines:
            key, text = (r[0], r[1], r[2]), _strip_cr(r[3])
            if r[1] == 1 or text == "" or text == head:
                out[key] = ("skipped", None)
            elif collide:
                out[key] = ("quarantined", "header_collision")
            else:
                fields = next(csv.reader([text]))
                if len(fields) != len(names):
                    out[key] = ("quarantined", "field_count")
                elif not re.fullmatch(r"[0-9]+", dict(zip(names, fields)).get("summons_number", "")):
                    out[key] = ("quarantined", "bad_summons")
                else:
                    out[key] = ("accepted", dict(zip(names, fields)).get("plate_id") or None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force_on_stored_lines(spark, data_dir, folder):
    if not os.path.isdir(os.path.join(data_dir, folder)):
        pytest.skip(f"no {folder} tables")
    lines = read_file_lines(spark, os.path.join(data_dir, folder))
    expected = _brute_force(lines.collect())
    for r in classify_lines(lines).collect():
        got = (r.status, r.reason if r.status != "accepted" else r.plate_id)
        assert got == expected[(r.file_name, r.line_number, r.received_at)]


def test_late_ticket_audit(spark):
    lines = _lines(spark, {
        ("x.csv", dt.datetime(2017, 3, 1, 23, 30)): [
            HEADER,
            "1,P,NY,2017-01-01,1,A,B,1,1,0100A",
            "2,P,NY,2017-02-28,1,A,B,1,1,0100A",
            "3,P,NY,,1,A,B,1,1,0100A",
        ],
    })
    r = late_ticket_audit(lines).first()
    assert (r.arrival_date, r.accepted_lines, r.late_lines, r.max_lag_days) == (dt.date(2017, 3, 1), 3, 1, 59)
    assert set(TICKET_COLUMNS) <= set(classify_lines(lines).columns)
