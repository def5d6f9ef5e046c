"""Decoding table of the distinct clock texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import clock


def clock_text_decode(raw: DataFrame) -> DataFrame:
    """One row per distinct clock text (NULL included) with its decoded parts and ticket count.

    The texts are counted first, so the decoding runs once per distinct text
    rather than once per ticket.
    """
    counted = raw.groupBy("violation_time").agg(F.count(F.lit(1)).alias("tickets"))
    decoded = clock.decode_clock(counted, "violation_time", "_clock_")
    return decoded.select(
        "violation_time",
        F.col("_clock_hour").alias("violation_hour"),
        F.col("_clock_minute").alias("violation_minute"),
        F.col("_clock_meridiem").alias("meridiem"),
        clock.hour_bin("_clock_hour").alias("hour_bin"),
        clock.is_kept_time("violation_time").alias("kept"),
        "tickets",
    )
