"""Places of pattern matches in texts, with SQL functions only.

SQL has no function that returns where each match of a pattern stands. But the
pieces between the matches and the matches themselves add up to the text, so
their lengths give every start. Patterns should neither recurse nor rescan:
groups repeat possessively (``++``), and runs start where no run can have
started before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256  # values that ``running`` joins before it puts them together
LEAF = 1024
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, working ``value`` out only once however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each place in an array of whole numbers, all values up to there joined by ``join`` (a sum or maximum, say).

    An array can only grow by being copied, so blocks are done on their own and then put on top of each other.
    """

    def scan(part: Column) -> Column:
        longer = lambda done, value: F.concat(done, F.array(F.when(F.size(done) == 0, value).otherwise(join(F.element_at(done, -1), value))))
        return F.aggregate(part, F.array().cast("array<int>"), longer)

    def stacked(parts: Column) -> Column:
        tops = scan(F.transform(parts, lambda part: F.element_at(part, -1)))
        return once(tops, lambda tops: F.flatten(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(F.transform(part, lambda value: join(tops[i - 1], value))))))

    def scanned(values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), lambda at: scan(F.slice(values, at, F.lit(BLOCK))))
        return F.when(F.size(values) == 0, values).otherwise(once(parts, stacked))

    return once(values, scanned)


def leaves(text: Column) -> Column:
    """A text in pieces of ``LEAF`` code points, from which ``cut`` reads without starting at the beginning."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{LEAF}}}"), F.lit(0))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end`` (code points from 0, exclusive; both within the text)."""
    first = F.floor(start / LEAF).cast("int")
    some = F.slice(pieces, first + 1, F.ceil(end / LEAF).cast("int") - first)
    return F.when(end <= start, "").otherwise(F.substr(F.array_join(some, ""), start - first * LEAF + 1, end - start))


def spans(text: Column, kind: str, pattern: str, holds: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` for which ``holds`` is true, as an array of ``SPAN`` in order.

    Positions count code points from 0; the end is exclusive. Matches that
    fail are dropped without another try inside them. ``text`` must not be null.
    """
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: gap + F.char_length(match))
        span = lambda match, end: F.struct(F.lit(kind).alias("kind"), (end - F.char_length(match)).alias("start"), end.alias("end"), match.alias("value"))
        every = F.zip_with(found, running(steps, lambda a, b: a + b), span)
        return every if holds is None else F.filter(every, lambda s: holds(s["value"]))

    # a text without the pattern, the usual case, takes one pass
    return F.when(F.rlike(text, F.lit(pattern)), once(found, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span in an array, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
