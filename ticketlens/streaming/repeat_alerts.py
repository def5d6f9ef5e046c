"""Alerts to plates that collect several tickets within a few days, kept up to date while deliveries stream in.

The ticket log keeps one more count view: tickets per plate, arrival and issue
date. After each micro-batch, the alerts of the plates that it touched are
worked out again from these counts and written; the latest batch to have
touched a plate holds all its alerts. That is safe to repeat, so a batch that
stopped half-way is simply done again, and the order in which
deliveries were batched makes no difference in the end.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.plans.ticket_log import COUNT_VIEWS, TicketLog
from ticketlens.schema import PLACEHOLDER_PLATES
from ticketlens.streaming.ticket_stream import start_ticket_stream

VIEW = "plate_arrivals"
ALERT_SCHEMA = "plate_id string, alerted_at timestamp, tickets long, batch long, attempt string"


def _plate_arrival_key(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(list(PLACEHOLDER_PLATES)) & F.col("issue_date").isNotNull())
    return kept.select("plate_id", "received_at", "issue_date")


def repeat_alerts(arrivals: DataFrame, least: int = 3, days: int = 7) -> DataFrame:
    """``plate_id``, ``alerted_at`` and ``tickets`` from counts (``tickets``) per ``plate_id``, ``received_at`` and ``issue_date``.

    An alert says that with the tickets that arrived then, some span of
    ``days`` dates with one of them holds ``least`` tickets or more, and how many at most.
    Each count goes to every span that its date lies in, so a span's running total is all that is needed.
    """
    starts = F.sequence(F.date_sub("issue_date", days - 1), F.col("issue_date"))
    spans = arrivals.select("plate_id", "received_at", "tickets", F.explode(starts).alias("start"))
    spans = spans.groupBy("plate_id", "start", "received_at").agg(F.sum("tickets").alias("tickets"))
    so_far = F.sum("tickets").over(Window.partitionBy("plate_id", "start").orderBy("received_at"))
    fullest = spans.withColumn("so_far", so_far).groupBy("plate_id", "received_at").agg(F.max("so_far").alias("tickets"))
    return fullest.where(F.col("tickets") >= least).select("plate_id", F.col("received_at").alias("alerted_at"), "tickets")


def ticket_log(spark: SparkSession, root: str) -> TicketLog:
    """A log that also counts what alerts need."""
    return TicketLog(spark, root, {**COUNT_VIEWS, VIEW: _plate_arrival_key})


def write_alerts(log: TicketLog, batch_id: int) -> None:
    """Write all alerts of the plates that batch ``batch_id`` changed, and a row without alert for plates that have none."""
    plates = log.changes(VIEW, batch_id).select("plate_id").distinct()
    arrivals = log.counts(VIEW).join(plates, "plate_id", "left_semi")
    found = plates.join(repeat_alerts(arrivals), "plate_id", "left")
    found.write.parquet(os.path.join(log.root, "alerts", f"batch={batch_id}", f"attempt=a{uuid.uuid4().hex}"))


def current_alerts(log: TicketLog) -> DataFrame:
    """The alerts of every plate as of the latest batch that changed it."""
    alerts = log.spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(log.root, "alerts"))
    latest = alerts.groupBy("plate_id").agg(F.max(F.struct("batch", "attempt")).alias("last"))
    found = alerts.join(latest, "plate_id").where((F.col("batch") == F.col("last.batch")) & (F.col("attempt") == F.col("last.attempt")))
    return found.where(F.col("alerted_at").isNotNull()).select("plate_id", "alerted_at", "tickets")


def alert_until_caught_up(spark: SparkSession, source: str, root: str, **options) -> DataFrame:
    """Process all deliveries in ``source`` that are new to the log at ``root``, and return the current alerts."""
    log = ticket_log(spark, root)
    start_ticket_stream(spark, source, root, available_now=True, log=log, after_batch=write_alerts, **options).awaitTermination()
    return current_alerts(log)
