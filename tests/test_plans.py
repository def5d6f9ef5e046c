"""Physical plans: no Python evaluation, filters reach the scan, limits apply before shuffles."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from ticketlens.plans import cleaning, jobs
from ticketlens.plans.vehicle_details import fill_vehicle_details
from ticketlens.sources.tables import read_tickets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["top_codes_by_hour_bin", "clean_tickets", "ticket_fines",
                                  "missing_value_audit", "top_codes_by_precinct", "malformed_line_report",
                                  "plate_ticket_history", "duplicate_conflict_columns", "sql_over_view"])
def test_no_python_in_plan(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedup_limits_rows_before_the_shuffle(spark, data_dir):
    plan = plan_text(cleaning.dedup_tickets(read_tickets(spark, os.path.join(data_dir, "sf0.001"))))
    tree = plan.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    exchange_at = tree.index("Exchange")
    assert tree.find("WindowGroupLimit", exchange_at) > exchange_at


def test_top_k_takes_ordered_without_range_shuffle(spark, data_dir):
    plan = plan_text(jobs.top_violation_codes(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_flagship_ranks_counted_pairs(spark, data_dir):
    plan = plan_text(jobs.top_codes_by_hour_bin(spark, os.path.join(data_dir, "sf0.001")))
    tree = plan.split("\n\n")[0]
    window_at = tree.index("Window ")
    aggregate_at = tree.find("HashAggregate", window_at)
    assert aggregate_at > window_at
    # Two limits for the rank over counted pairs, above the aggregate; two more in the dedup below it.
    assert tree.count("WindowGroupLimit", window_at, aggregate_at) == 2
    assert tree.count("WindowGroupLimit") == 4


def test_filters_and_columns_reach_parquet(spark, data_dir):
    df = read_tickets(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df.where(F.col("violation_code") == 21).select("plate_id"))
    assert "PushedFilters: [IsNotNull(violation_code), EqualTo(violation_code,21)]" in plan
    assert "ReadSchema: struct<plate_id:string,violation_code:int>" in plan


def test_history_is_divided_at_one_written_value(spark, data_dir, monkeypatch):
    parts = []
    extend = jobs.extend_history
    monkeypatch.setattr(jobs, "extend_history", lambda *given: parts.extend(given) or extend(*given))
    jobs.ticket_version_history(spark, os.path.join(data_dir, "sf0.001"))
    assert len(parts) == 3
    assert not any("percentile_approx" in plan_text(part) for part in parts)


def test_misread_plates_move_before_they_are_listed(spark, data_dir):
    tree = plan_text(jobs.misread_plates(spark, os.path.join(data_dir, "sf0.001"))).split("\n\n")[0]
    assert tree.split("Exchange")[1].count("Generate") == 3  # places, characters left out, and pairs found


def test_details_are_counted_for_incomplete_plates_only(spark, data_dir):
    deduped = cleaning.dedup_tickets(read_tickets(spark, os.path.join(data_dir, "sf0.001")))
    tree = plan_text(fill_vehicle_details(deduped)).split("\n\n")[0]
    assert "Join LeftSemi" in tree[tree.index("Generate"):]


def test_dump_is_deduplicated_once_for_its_comparison(spark, data_dir, monkeypatch):
    made, deduped = [], jobs._deduped
    monkeypatch.setattr(jobs, "_deduped", lambda *given: made.append(given) or deduped(*given))
    folder = os.path.join(data_dir, "sf0.001")
    found = jobs.dump_delivery_differences(spark, folder)
    assert len(made) == 1
    numbers = lambda df: {r[0] for r in df.select("summons_number").collect()}
    added = numbers(jobs.ticket_csv_ingest(spark, folder)) - numbers(read_tickets(spark, folder))
    assert added and found.agg(F.sum("added"), F.sum("removed"), F.sum("changed")).first() == (len(added), 0, 0)
