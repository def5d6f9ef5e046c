"""Distinct plates of any period from one stored sketch a day, without reading tickets again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_plate_sketches(tickets: DataFrame, precision: int = 14) -> DataFrame:
    """One HyperLogLog sketch of the plates ticketed on each issue date (``2**precision`` bytes at most)."""
    return tickets.where(F.col("issue_date").isNotNull()).groupBy("issue_date").agg(F.hll_sketch_agg("plate_id", precision).alias("plates"))


def distinct_plates(sketches: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct plates between the two dates of each period, both included; periods may overlap.

    A period without tickets has no row.
    """
    known = F.array(*[F.struct(F.lit(first).alias("first_date"), F.lit(last).alias("last_date")) for first, last in sorted(set(periods))])
    own = F.explode(F.filter(known, lambda p: F.col("issue_date").between(p["first_date"], p["last_date"])))
    merged = sketches.select(own.alias("period"), "plates").groupBy("period.first_date", "period.last_date").agg(F.hll_union_agg("plates").alias("plates"))
    return merged.select("first_date", "last_date", F.hll_sketch_estimate("plates").cast("double").alias("approx_plates"))
