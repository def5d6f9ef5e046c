"""Plates that are probably misreadings of another plate: one character apart, on a vehicle that looks the same.

Two plates are one edit apart if they become the same text once a character is
left out of one or both at the same place. So every plate is listed
under each text that it turns into that way, and plates meet only where
place, remaining text, state and make agree. Every pair that meets is a result,
so no plate is compared with plates that don't match it, and a meeting place
holds no more plates than there are characters to put there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.schema import PLACEHOLDER_PLATES, STATE_SENTINEL

END = 3  # characters at the start or end of a plate by which plates are first brought together


def _stated(column: str, *missing: str) -> Column:
    """The text of ``column``, or null where it is blank or stands for a missing value."""
    value = F.col(column)
    return F.when((F.trim(value) != "") & ~value.isin("nan", *missing), value)


def _ends(size: Column) -> tuple[Column, Column]:
    """How many characters at the start, and how many at the end, two plates share one of, if the shorter has ``size``."""
    return F.least(F.lit(END), F.floor(size / 2)).cast("int"), F.least(F.lit(END), F.ceil(size / 2)).cast("int")


def _meeting_places(plates: DataFrame) -> DataFrame:
    """Each of ``plates`` under every text that it may share with another one: hashes ``a`` and ``b`` of it, with its state, make and place.

    At a place ``at``, either nothing is left out (the other plate has one more character there) or one character.
    An edit leaves the start or the end of a plate as it is. So plates are first brought together (``end_hash``) by
    these, and listed under their texts only then: what moves is about two rows for each plate.
    """
    size = F.char_length("plate")
    ends = []
    for shorter in (size, F.greatest(size - 1, F.lit(0))):  # this plate, or one with a character less
        start, end = _ends(shorter)
        ends += [F.struct(F.lit(True).alias("first"), start.alias("n")), F.struct(F.lit(False).alias("first"), end.alias("n"))]
    near = plates.select("*", F.explode(F.array_distinct(F.array(*ends))).alias("end"))
    kept = F.when(F.col("end.first"), F.substr("plate", F.lit(1), F.col("end.n"))).otherwise(F.substr("plate", size - F.col("end.n") + 1))
    near = near.select("*", F.xxhash64("state", "make", "end", kept).alias("end_hash"))
    # As many parts as any shuffle has: merged ones would be small now, but not once the plates are listed.
    near = near.repartition(int(plates.sparkSession.conf.get("spark.sql.shuffle.partitions")), "end_hash")
    first, last = F.when(F.col("end.first"), F.col("end.n")).otherwise(0), F.when(F.col("end.first"), size).otherwise(size - F.col("end.n"))
    listed = near.select("*", last.alias("last"), F.explode(F.sequence(first, last)).alias("at"))
    listed = listed.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("skipped")).where(F.col("at") + F.col("skipped") <= F.col("last"))
    parts = ("state", "make", "at", F.substr("plate", F.lit(1), "at"), F.substr("plate", F.col("at") + F.col("skipped") + 1))
    return listed.select("plate", "tickets", "end_hash", F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b"))


def misread_plates(deduped: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_PLATES) -> DataFrame:
    """Pairs of plates that inserting, deleting or replacing one character makes equal, with the tickets of each.

    Some ticket of one must agree with some ticket of the other in
    registration state and make, neither of them missing. ``likely_plate`` has
    more tickets, or on a tie the smaller text. Placeholder plates are left out.
    """
    kept = deduped.where(F.col("plate_id").isNotNull() & ~F.col("plate_id").isin(list(placeholders)))
    state, make = _stated("registration_state", STATE_SENTINEL), _stated("vehicle_make")
    looks = kept.groupBy(F.col("plate_id").alias("plate"), state.alias("state"), make.alias("make")).agg(F.count("*").alias("n"))
    seen = looks.withColumn("tickets", F.sum("n").over(Window.partitionBy("plate"))).drop("n").where("state is not null and make is not null")
    place = ("a", "b", "end_hash")
    shared = _meeting_places(seen).withColumn("n", F.count("*").over(Window.partitionBy(*place))).where("n > 1")
    met = shared.groupBy(*place).agg(F.collect_list(F.struct("plate", "tickets")).alias("met"))

    def likelier(a: Column, b: Column) -> Column:
        return (a["tickets"] > b["tickets"]) | ((a["tickets"] == b["tickets"]) & (a["plate"] < b["plate"]))

    def suspects(likely: Column) -> Column:
        return F.transform(F.filter("met", lambda other: likelier(likely, other)), lambda other: F.struct(other.alias("suspect"), likely.alias("likely")))

    pairs = met.select(F.explode(F.flatten(F.transform("met", suspects))).alias("pair"))
    return pairs.select(
        F.col("pair.suspect.plate").alias("suspect_plate"),
        F.col("pair.likely.plate").alias("likely_plate"),
        F.col("pair.suspect.tickets").alias("suspect_tickets"),
        F.col("pair.likely.tickets").alias("likely_tickets"),
    ).distinct()  # a pair may meet at several places, and for several states and makes
