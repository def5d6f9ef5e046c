"""Frequency counts and top-k rankings.

Counting always happens before ranking: ``groupBy().count()`` is a partial
aggregate, so hot values collapse map-side and the rank step only sees one row
per distinct value (or pair), never ticket rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


#: Column of a merged table: how many equal rows each of its rows stands for.
MERGED = "_merged_rows"


def merge_equal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` cut to ``columns``, with equal rows merged into one that knows their number.

    Reports that count with ``row_count`` give the same result on it as on
    ``df``, as long as they keep its column ``MERGED`` until they count.
    """
    return df.groupBy(*columns).agg(row_count(df).alias(MERGED))


def row_count(df: DataFrame) -> Column:
    """Aggregate that counts the rows of ``df``; a merged row counts as often as it occurred."""
    return F.coalesce(F.sum(MERGED), F.lit(0)) if MERGED in df.columns else F.count(F.lit(1))


def frequency(df: DataFrame, keys: str | Sequence[str], name: str = "frequency") -> DataFrame:
    """Row count per value of ``keys``; NULL is a group of its own."""
    return df.groupBy(*_as_list(keys)).agg(row_count(df).alias(name))


def exclude_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose ``column`` equals one of ``values``; NULLs are kept."""
    values = list(values)
    if not values:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(values))


def rank_order(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Count descending, then each key ascending with NULLs last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(
    df: DataFrame,
    key: str | Sequence[str],
    k: int,
    name: str = "frequency",
    skip: int = 0,
) -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties to the smaller value, NULL last.

    Planned as a partial aggregate followed by ``TakeOrderedAndProject``: no
    range shuffle and no sort of the full result.
    """
    keys = _as_list(key)
    counted = frequency(df, keys, name)
    ordered = counted.orderBy(*rank_order(name, keys))
    if skip:
        ordered = ordered.offset(skip)
    return ordered.limit(k)


def top_n_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    key: str | Sequence[str],
    n: int,
    with_ties: bool = False,
    name: str = "frequency",
    counted: bool = False,
) -> DataFrame:
    """Within each group, the ``n`` most frequent values of ``key``.

    ``with_ties=False`` keeps exactly ``min(n, distinct values)`` rows per
    group, ties going to the smaller key (NULL last). ``with_ties=True`` keeps
    every value whose dense rank of count is at most ``n``, so a group may
    return more than ``n`` rows. The window runs over the counted pairs, and
    Spark applies the rank limit on both sides of the shuffle.
    If ``counted`` is true, ``df`` already holds the counts in column ``name``.
    """
    groups, keys = _as_list(group), _as_list(key)
    pairs = df if counted else frequency(df, groups + keys, name)
    w = Window.partitionBy(*groups)
    if with_ties:
        ranked = pairs.withColumn("_rank", F.dense_rank().over(w.orderBy(F.col(name).desc())))
    else:
        ranked = pairs.withColumn("_rank", F.row_number().over(w.orderBy(*rank_order(name, keys))))
    return ranked.where(F.col("_rank") <= n).drop("_rank")
