"""Reports on ranges of summons numbers: numbers that were never used, and ranges in which two tables differ.

Both cut the numbers into ranges of equal width. Rows only meet within their
range; across ranges, one small row each is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.joins import broadcast_if_small
from ticketlens.schema import KEY

WIDTH = 1_000_000  # ten-digit numbers have 10,000 such ranges at most
MAX_BROADCAST_RANGES = 100_000


def _range_start(width: int) -> Column:
    return F.col(KEY) - F.pmod(KEY, F.lit(width))


def summons_number_gaps(tickets: DataFrame, width: int = WIDTH) -> DataFrame:
    """Runs of unused summons numbers (``first_unused``, ``last_unused``, ``numbers``) between the least and the largest one.

    Repeated numbers do no harm. Every number looks up the next one in its own
    range; the last of a range takes the first of the next range with rows.
    """
    numbers = tickets.where(F.col(KEY).isNotNull()).select(KEY, _range_start(width).alias("start"))
    firsts = numbers.groupBy("start").agg(F.min(KEY).alias("first"))
    firsts = firsts.select("start", F.lead("first").over(Window.orderBy("start")).alias("beyond"))
    following = F.lead(KEY).over(Window.partitionBy("start").orderBy(KEY))
    pairs = numbers.withColumn("following", following).join(firsts, "start")
    pairs = pairs.select(KEY, F.coalesce("following", "beyond").alias("following"))
    first, last = F.col(KEY) + 1, F.col("following") - 1
    return pairs.where(first <= last).select(first.alias("first_unused"), last.alias("last_unused"), (last - first + 1).alias("numbers"))


def range_differences(before: DataFrame, after: DataFrame, width: int = WIDTH) -> DataFrame:
    """Ranges of summons numbers in which two tables differ, with the rows removed, added and changed there.

    Both tables hold a number once at most; the columns of ``before`` are
    compared. First each range is summed up to its row count and a digest,
    without moving rows; only rows of ranges in which these differ are joined.
    """
    columns = before.columns
    sides = [t.select(*columns, _range_start(width).alias("first_number")) for t in (before, after)]
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).alias("digest")
    digests = [t.groupBy("first_number").agg(digest) for t in sides]
    compared = digests[0].unionByName(digests[1]).groupBy("first_number")
    compared = compared.agg(F.count(F.lit(1)).alias("sides"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    differ = broadcast_if_small(compared.where((F.col("sides") == 1) | (F.col("least") != F.col("most"))).select("first_number"), MAX_BROADCAST_RANGES)
    old, new = (
        t.join(differ, "first_number", "left_semi").select("first_number", KEY, F.struct(*columns).alias(side))
        for t, side in zip(sides, ("old", "new"))
    )
    rows = old.join(new, ["first_number", KEY], "full")
    kinds = {
        "removed": F.col("new").isNull(),
        "added": F.col("old").isNull(),
        "changed": F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")),
    }
    counted = rows.groupBy("first_number").agg(*[F.count_if(x).alias(name) for name, x in kinds.items()])
    return counted.select("first_number", (F.col("first_number") + width - 1).alias("last_number"), *kinds)
