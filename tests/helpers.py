"""Small helpers shared by the tests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketlens.schema import TICKET_SCHEMA


def tickets(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A ticket table from tuples in export column order."""
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def ticket(summons, plate="P1", state="NY", date=dt.date(2017, 3, 1), code=21, body="SUBN",
           make="TOYOT", vprec=14, iprec=14, time="0143A"):
    return (summons, plate, state, date, code, body, make, vprec, iprec, time)


def as_set(df: DataFrame) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples, for order-insensitive comparison."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
