"""Incremental loading of delivered ticket files into the first-arrival table.

Each run merges the deliveries not yet recorded in the table's delivery list,
earliest first, as one batch of the ticket log. Re-running with nothing new
changes nothing; a run that stopped before committing is done again under the
same batch id in fresh folders, and what it had written is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.plans.ticket_log import TicketLog
from ticketlens.sources.delivered_lines import DELIVERY_KEY


def pending_deliveries(log: TicketLog, lines: DataFrame) -> DataFrame:
    """Deliveries of which ``lines`` holds more lines than any run has loaded.

    One whose remaining lines landed later is loaded again as a whole, which
    adds only what was missing.
    """
    arrived = lines.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("arrived"))
    loaded = log.deliveries().groupBy(*DELIVERY_KEY).agg(F.max("lines").alias("loaded"))
    counted = arrived.join(loaded, list(DELIVERY_KEY), "left")
    return counted.where(F.col("arrived") > F.coalesce("loaded", F.lit(0))).select(*DELIVERY_KEY)


def load_deliveries(spark: SparkSession, lines: DataFrame, root: str,
                    max_deliveries: int | None = None) -> int:
    """Merge pending deliveries (at most ``max_deliveries``, earliest first); return how many."""
    log = TicketLog(spark, root)
    pending = pending_deliveries(log, lines)
    if max_deliveries is not None:
        # At most max_deliveries keys, so broadcasting them is bounded.
        pending = F.broadcast(pending.orderBy("received_at", "file_name").limit(max_deliveries))
    pending = pending.persist()
    try:
        n, earliest, latest = pending.agg(F.count(F.lit(1)), F.min("received_at"), F.max("received_at")).first()
        if n:
            # The bounds reach the scan, which skips the lines of older deliveries.
            recent = lines.where(F.col("received_at").between(earliest, latest))
            batch = recent.join(pending, list(DELIVERY_KEY), "left_semi")
            log.merge(batch, log.next_batch_id())
    finally:
        pending.unpersist()
    return n


def load_all(spark: SparkSession, lines: DataFrame, root: str, runs: int = 1) -> TicketLog:
    """Load every pending delivery in about ``runs`` runs of equal size, then check nothing is left."""
    log = TicketLog(spark, root)
    per_run = None
    if runs > 1:
        total = pending_deliveries(log, lines).count()
        per_run = max(1, -(-total // runs))
    while load_deliveries(spark, lines, root, per_run):
        pass
    return log
