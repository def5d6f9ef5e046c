"""History of delivered tickets: every version with the time it was valid."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.schema import KEY, PAYLOAD_COLUMNS, TICKET_COLUMNS


def version_history(accepted: DataFrame) -> DataFrame:
    """One row per version of each ticket among the accepted lines of all deliveries.

    A line that a later delivery of its file repeats unchanged counts once. In
    order of arrival, a line that differs from the one before it in any ticket
    column (NULL equals NULL) starts a version, which is valid until the next.
    """
    first = accepted.groupBy(*TICKET_COLUMNS, "file_name", "line_number").agg(F.min("received_at").alias("received_at"))
    arrival = Window.partitionBy(KEY).orderBy("received_at", "file_name", "line_number")
    values = F.struct(*PAYLOAD_COLUMNS)
    starts = first.withColumn("_starts", ~values.eqNullSafe(F.lag(values).over(arrival))).where("_starts")
    following = F.lead("received_at").over(arrival)
    return starts.select(
        KEY,
        F.row_number().over(arrival).alias("version"),
        *PAYLOAD_COLUMNS,
        F.col("received_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def extend_history(history: DataFrame, earlier: DataFrame, new: DataFrame) -> DataFrame:
    """``history`` of the accepted lines ``earlier``, brought up to date with the accepted lines ``new``.

    Only tickets that occur among the new lines are worked out again.
    """
    touched = new.select(KEY).distinct()
    again = earlier.join(touched, KEY, "left_semi").unionByName(new)
    return history.join(touched, KEY, "left_anti").unionByName(version_history(again))


def tickets_as_of(history: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The ticket table as it stood at each of ``moments`` (times with a zone): one row per moment and ticket known by then.

    A version holds from its start up to, but without, the start of the next.
    So one that was replaced within its own delivery never shows, and later
    deliveries don't change a moment's rows. Each version is compared with the few moments
    in place, without a join; versions that start after the last moment aren't read.
    """
    named = sorted(set(moments))
    if not named:
        return history.select(F.lit(None).cast("timestamp").alias("as_of"), KEY, "version", *PAYLOAD_COLUMNS).limit(0)
    held = F.filter(
        F.array(*map(F.lit, named)),
        lambda moment: (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to"))),
    )
    known = history.where(F.col("valid_from") <= F.lit(named[-1]))
    return known.select(F.explode(held).alias("as_of"), KEY, "version", *PAYLOAD_COLUMNS)
