"""Audits of the delivered ticket files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.calendar import utc_date
from ticketlens.sources.delivered_lines import DELIVERY_KEY, accepted_tickets, classify_lines


def file_delivery_audit(lines: DataFrame) -> DataFrame:
    """Per delivery: total, accepted, quarantined and skipped lines, and whether it is a re-delivery.

    Lines are classified and counted per delivery in one aggregate; the
    re-delivery flag is a window over the per-delivery rows of one file name.
    """
    status = F.col("status")
    per_delivery = classify_lines(lines).groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(status == "accepted").alias("accepted_lines"),
        F.count_if(status == "quarantined").alias("quarantined_lines"),
        F.count_if(status == "skipped").alias("skipped_lines"),
    )
    first_arrival = F.min("received_at").over(Window.partitionBy("file_name"))
    return per_delivery.withColumn("redelivery", F.col("received_at") > first_arrival)


def late_ticket_audit(lines: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per UTC arrival date: accepted lines, lines later than the threshold, and the longest lag."""
    accepted = accepted_tickets(classify_lines(lines))
    arrival = utc_date("received_at")
    lagged = accepted.select(
        arrival.alias("arrival_date"),
        F.datediff(arrival, F.col("issue_date")).alias("lag_days"),
    )
    return lagged.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("accepted_lines"),
        F.count_if(F.col("lag_days") > threshold_days).alias("late_lines"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def held_line_report(arrivals: DataFrame) -> DataFrame:
    """Every line of the deliveries whose first line hasn't arrived, with the seconds since it was stored.

    Time is measured up to the latest line in ``arrivals``, so the report doesn't depend on when it
    runs. A header delivered with another delivery of the same file doesn't count.
    """
    headers = arrivals.where(F.col("line_number") == 1).select(*DELIVERY_KEY)
    now = arrivals.agg(F.max(F.unix_micros("stored_at"))).scalar()
    waited = F.floor((now - F.unix_micros("stored_at")) / 1_000_000)
    held = arrivals.join(headers, list(DELIVERY_KEY), "left_anti")
    return held.select(*DELIVERY_KEY, "line_number", "line", "stored_at", waited.alias("waited_seconds"))
