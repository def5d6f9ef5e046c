"""Readers for the stored ticket tables.

Tables live as Parquet under one folder, ``<folder>/<name>.parquet``. Readers
project the declared columns so that Catalyst prunes the scan to what each
query uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketlens.schema import FILE_LINE_SCHEMA, FINE_SCHEDULE_SCHEMA, LINE_ARRIVAL_SCHEMA, TICKET_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any stored table as it is."""
    return spark.read.parquet(table_path(folder, name))


def _declared(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """``parking_tickets``: the raw ticket dump, ten typed columns."""
    return _declared(spark, table_path(folder, "parking_tickets"), TICKET_SCHEMA)


def read_fine_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """``fine_schedule``: one row per violation code with its two fine amounts."""
    return _declared(spark, table_path(folder, "fine_schedule"), FINE_SCHEDULE_SCHEMA)


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``ticket_file_lines``: one row per physical line of each delivered CSV file."""
    return _declared(spark, table_path(folder, "ticket_file_lines"), FILE_LINE_SCHEMA)


def read_line_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """``ticket_line_arrivals``: one row per line of deliveries that arrive in pieces, with the stored file that brought it."""
    return _declared(spark, table_path(folder, "ticket_line_arrivals"), LINE_ARRIVAL_SCHEMA)
