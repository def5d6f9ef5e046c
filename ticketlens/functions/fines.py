"""Fine estimates from the fine schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_of_present(*cols: str | Column) -> Column:
    """Mean of the non-NULL values among ``cols`` as a double; NULL when all are NULL."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cs), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cs), F.lit(0))
    return F.when(present > 0, total / present)


def map_values(c: str | Column, mapping: dict, default=None) -> Column:
    """Look up a constant per value of ``c`` from ``mapping``; unmatched values get ``default``.

    Built as one chained CASE expression, for short fixed tables typed in by
    an analyst; a schedule that lives in a table is joined instead.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for key, value in mapping.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def code_fines(schedule: DataFrame) -> DataFrame:
    """One row per violation code with its estimated fine.

    A ticket's fine is estimated as the mean of the central-zone and
    other-area amounts; a code fined in only one area uses that amount.
    Output: ``violation_code int, fine double, has_row boolean``.
    """
    return schedule.select(
        "violation_code",
        mean_of_present("fine_central_zone", "fine_other_areas").alias("fine"),
        F.lit(True).alias("has_row"),
    )
