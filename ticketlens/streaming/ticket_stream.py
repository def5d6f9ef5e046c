"""Structured Streaming ingest of delivered ticket lines.

``readStream`` picks up new files in arrival order, either Parquet files of
delivered lines (the ``ticket_file_lines`` layout) or the landed CSV files
themselves, and every micro-batch is merged
into the first-arrival ticket log through ``foreachBatch``. The stream's
checkpoint fixes which files form each batch id, and the log merges each
batch id once (a replay of a committed batch is skipped, an attempt that died
before committing is ignored), so a restart resumes where the stream stopped
and a replayed batch is never counted twice. No watermark drops late tickets: a
ticket issued long ago still lands in its own issue date's count.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlens.operators.ranking import top_n_per_group
from ticketlens.plans.ticket_log import TicketLog
from ticketlens.schema import FILE_LINE_SCHEMA
from ticketlens.sources.csv_files import number_lines, text_line_columns

__all__ = [
    "TicketLog",
    "run_until_caught_up",
    "start_ticket_stream",
    "streaming_code_counts",
    "streaming_daily_ticket_counts",
    "streaming_quarantine_counts",
    "streaming_top_codes_by_hour_bin",
]


def start_ticket_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    source_format: str = "parquet",
    log: TicketLog | None = None,
    after_batch: Callable[[TicketLog, int], None] | None = None,
) -> StreamingQuery:
    """Start streaming deliveries from ``source`` (a folder or glob) into the log at ``root``.

    ``source_format`` ``"parquet"`` reads files of delivered lines
    (``file_name, line_number, received_at, line``), among which a delivery
    may be spread in any way; ``"text"`` reads the landed CSV files themselves, one delivery
    per file, numbering their lines inside each micro-batch. ``available_now``
    processes what is there and stops; otherwise the query keeps running on
    ``processing_time``. ``after_batch`` runs with the log and the batch id once a batch is
    merged, and again if the stream stopped before it had finished.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "text":
        stream = text_line_columns(reader.option("lineSep", "\n").text(source))
        to_lines = number_lines
    elif source_format == "parquet":
        stream = reader.schema(FILE_LINE_SCHEMA).parquet(source)
        to_lines = None
    else:
        raise ValueError(f"unknown source format {source_format!r}")
    log = log or TicketLog(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.merge(to_lines(batch) if to_lines else batch, batch_id)
        if after_batch:
            after_batch(log, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint or os.path.join(root, "_stream_checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, root: str, **options) -> TicketLog:
    """Process everything currently in ``source`` and stop; return the log."""
    query = start_ticket_stream(spark, source, root, available_now=True, **options)
    query.awaitTermination()
    return TicketLog(spark, root)


def streaming_code_counts(log: TicketLog) -> DataFrame:
    return log.counts("violation_code")


def streaming_daily_ticket_counts(log: TicketLog) -> DataFrame:
    return log.counts("issue_date")


def streaming_quarantine_counts(log: TicketLog) -> DataFrame:
    """Quarantined delivered lines per reason across the committed micro-batches."""
    quarantined = log.quarantine()
    if quarantined is None:
        return log.spark.createDataFrame([], "reason string, lines bigint")
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def streaming_top_codes_by_hour_bin(log: TicketLog, n: int = 3) -> DataFrame:
    counted = log.counts("hour_bin_code", "frequency")
    return top_n_per_group(counted, "hour_bin", "violation_code", n, with_ties=True, counted=True)
