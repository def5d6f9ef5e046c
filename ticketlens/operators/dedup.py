"""Keep one whole row per key, choosing the survivor deterministically.

The survivor is the row that sorts first by a list of columns (ascending,
NULLs last). It is a ``row_number() == 1`` filter over a window partitioned
by the key. Spark plans that filter as a window group limit on both sides of
the shuffle: every map task sorts its rows and keeps only its first row per
key before shuffling, so a key holding a large share of the rows sends at
most one row per map task across the network and never lands whole in one
task. The sort compares plain columns, which is cheaper than aggregating a
struct of all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per ``key``: the first by ``order_by`` (default: all other columns).

    With the default order the survivor is fully determined (rows that tie on
    every column are identical). A narrower ``order_by`` leaves the choice
    among rows tied on it to Spark. Output columns keep the input order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    window = Window.partitionBy(*keys).orderBy(*[c if isinstance(c, Column) else F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_survivor_rank", F.row_number().over(window)).where(
        F.col("_survivor_rank") == 1
    ).drop("_survivor_rank")
