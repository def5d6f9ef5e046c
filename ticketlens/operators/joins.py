"""Joins against small sides: bounded by construction, or checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20


def keep_matching(
    df: DataFrame,
    column: str,
    values: DataFrame,
    values_column: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a value of ``values``; NULL matches NULL.

    A left-semi join, so ``df`` never grows. Pass ``bounded=True`` only when
    ``values`` has a row bound fixed by its plan (a ``limit(k)`` ranking):
    then it is broadcast and ``df`` is not shuffled at all. Otherwise the
    planner and adaptive execution choose the strategy from measured sizes.
    """
    vcol = values_column or column
    small = values.select(F.col(vcol).alias("_match_value")).distinct()
    if bounded:
        small = F.broadcast(small)
    return df.join(small, F.col(column).eqNullSafe(F.col("_match_value")), "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and about ``max_bytes`` of values, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stops early on a
    large side, which is then left to a shuffle join (with adaptive skew
    splitting) instead of being shipped to every executor.
    """
    size = sum((8 + F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0).cast("long"))
    found = df.select(size.alias("size")).limit(max_rows + 1).agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    if found["rows"] <= max_rows and found["bytes"] <= max_bytes:
        return F.broadcast(df)
    return df
