"""Fine pricing and revenue estimates.

The fine schedule is one row per violation code, so the lookup is a left
join against a table bounded by the code domain. No broadcast hint is forced:
Catalyst broadcasts it on its measured size and would fall back to a shuffle
join if a schedule ever outgrew the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.fines import code_fines, map_values
from ticketlens.operators.joins import keep_matching
from ticketlens.operators.ranking import row_count, top_k


def with_fine(tickets: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``fine`` (double) and ``has_schedule_row`` to each ticket; unmatched codes get NULL."""
    fines = code_fines(schedule).withColumnRenamed("violation_code", "_fine_code")
    joined = tickets.join(fines, tickets["violation_code"] == fines["_fine_code"], "left")
    return joined.withColumn("has_schedule_row", F.coalesce(F.col("has_row"), F.lit(False))).drop(
        "_fine_code", "has_row"
    )


def top_codes_timed(timed: DataFrame, k: int = 3) -> DataFrame:
    return top_k(timed, "violation_code", k)


def ticket_fines(timed: DataFrame, schedule: DataFrame | None = None, k: int = 3,
                 fines: dict[int, float] | None = None) -> DataFrame:
    """Each cleaned ticket of the ``k`` commonest codes, with its estimated fine.

    The codes are computed, then kept with a semi-join broadcast of at most
    ``k`` rows; NULL matches NULL, so a NULL code among the commonest counts.
    Fines come from ``schedule`` or, when given, from an explicit
    ``fines`` mapping of code to amount.
    """
    codes = top_codes_timed(timed, k)
    rows = keep_matching(timed.select("summons_number", "violation_code"), "violation_code", codes, bounded=True)
    if fines is not None:
        return rows.withColumn("fine", map_values("violation_code", fines).cast("double"))
    return with_fine(rows, schedule).select("summons_number", "violation_code", "fine")


def fine_revenue(fines: DataFrame) -> DataFrame:
    """Tickets and summed fines per code of ``ticket_fines``."""
    return fines.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("fine").alias("total_fine")
    )


def fine_revenue_all_codes(timed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Tickets, fine and total fine per code present in the cleaned tickets.

    Counted first, priced after: the join sees one row per code.
    """
    counted = timed.groupBy("violation_code").agg(row_count(timed).alias("tickets"))
    priced = with_fine(counted, schedule)
    return priced.select(
        "violation_code", "tickets", "fine", (F.col("tickets") * F.col("fine")).alias("total_fine")
    )


def revenue_by(timed: DataFrame, schedule: DataFrame, group: str) -> DataFrame:
    """Tickets, priced tickets and total fine per value of ``group``.

    Tickets are first counted per (group, code), so the price lookup joins
    counted pairs rather than ticket rows.
    """
    pairs = timed.groupBy(group, "violation_code").agg(row_count(timed).alias("n"))
    priced = with_fine(pairs, schedule)
    return priced.groupBy(group).agg(
        F.sum("n").cast("long").alias("tickets"),
        F.coalesce(F.sum(F.when(F.col("fine").isNotNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("priced_tickets"),
        F.coalesce(F.sum(F.col("n") * F.col("fine")), F.lit(0.0)).alias("total_fine"),
    )


def unpriced_codes_audit(timed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Codes in the cleaned tickets that the schedule cannot price, with the reason."""
    counted = timed.groupBy("violation_code").agg(row_count(timed).alias("tickets"))
    priced = with_fine(counted, schedule)
    reason = F.when(~F.col("has_schedule_row"), F.lit("no_schedule_row")).otherwise(F.lit("no_amount"))
    return priced.where(F.col("fine").isNull()).select("violation_code", reason.alias("reason"), "tickets")
