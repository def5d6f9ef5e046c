"""Every job with reference SQL returns what DuckDB returns over the same stored tables."""

import os

import duckdb
import pytest
from helpers import bag

from ticketlens.plans import jobs
from ticketlens.plans.delivery_sql import DELIVERY_REFERENCE_SQL
from ticketlens.plans.reference_sql import REFERENCE_SQL

TABLES = ("parking_tickets", "fine_schedule", "ticket_file_lines", "ticket_line_arrivals")


def _folders(data_dir):
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir, f))]


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
        connections[folder] = con
    return connections


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, duck, name, folder):
    if folder not in duck:
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, os.path.join(data_dir, folder))
    expected = duck[folder].execute(REFERENCE_SQL[name]).fetchall()
    assert bag(df.collect()) == bag(expected)


@pytest.mark.parametrize("name", sorted(DELIVERY_REFERENCE_SQL))
def test_delivery_job_matches_reference_sql(spark, data_dir, duck, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    expected = duck["sf0.001"].execute(DELIVERY_REFERENCE_SQL[name]).fetchall()
    assert bag(df.collect()) == bag(expected)
