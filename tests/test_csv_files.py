"""CSV scan: header normalisation and an exact round trip of the stored tickets."""

import os

import pytest
from helpers import bag

from ticketlens.sources.csv_files import normalize_columns, read_ticket_csv, write_ticket_csv
from ticketlens.sources.tables import read_tickets


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` Plate ID ` int, `Issue Date` int")
    assert normalize_columns(df).columns == ["plate_id", "issue_date"]


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_round_trip(spark, data_dir, scratch):
    tickets = read_tickets(spark, os.path.join(data_dir, "sf0.001"))
    path = os.path.join(scratch, "tickets_csv")
    write_ticket_csv(tickets, path)
    back = read_ticket_csv(spark, path)
    assert back.schema == tickets.schema
    # The export format writes missing text as an empty field, so empty text reads back as missing.
    def blank_to_null(rows):
        return bag(tuple(None if v == "" else v for v in r) for r in rows)

    assert blank_to_null(back.collect()) == blank_to_null(tickets.collect())


def test_reordered_and_partial_header(spark, scratch):
    path = os.path.join(scratch, "one.csv")
    with open(path, "w") as f:
        f.write(" VIOLATION TIME ,Summons Number,Issue Date,Violation Code\n0143A,1000000001,2017-02-30,XX\n")
    r = read_ticket_csv(spark, path).first()
    assert (r.summons_number, r.violation_time, r.issue_date, r.violation_code, r.plate_id) == (
        1000000001, "0143A", None, None, None)


def test_landed_files_become_numbered_lines(spark, scratch):
    from ticketlens.sources.csv_files import delivered_lines_from_files
    from ticketlens.sources.delivered_lines import ticket_csv_ingest

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Two made-up deliveries: one long file with CRLF endings, one with its columns reordered.
    long_lines = ["Summons Number,Plate ID,Issue Date"] + [f"{1000000000 + i},P{i},2017-01-0{1 + i % 9}" for i in range(400)]
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("\r\n".join(long_lines) + "\r\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("Issue Date, plate id ,Summons Number\n2017-02-01,Q1,2000000001\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = delivered_lines_from_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 2
        got = {(os.path.basename(r.file_name), r.line_number): r.line for r in lines.collect()}
        rows = ticket_csv_ingest(lines).select("summons_number", "plate_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("a.csv", i + 1): text + "\r" for i, text in enumerate(long_lines)}
    expected.update({("b.csv", 1): "Issue Date, plate id ,Summons Number", ("b.csv", 2): "2017-02-01,Q1,2000000001"})
    assert got == expected
    assert len(rows) == 401 and (2000000001, "Q1") in {tuple(r) for r in rows}
