"""Tables that a job writes for itself: cutting lineage at them lets a job survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketlens.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint folder, and read again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, longer if ``df`` has such a column already."""
    while name.lower() in (column.lower() for column in df.columns):
        name += "_"
    return name
