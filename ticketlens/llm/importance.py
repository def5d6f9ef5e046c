"""Importance resampling: draw the documents whose words look most like those of a target set.

Every run of words falls into one of a fixed number of buckets. Its gain is the
log of how much commoner its bucket is in the target than in the corpus, and a
document's weight is the sum of its gains. Noise that depends on a seed and the
document's id turns the weights into a draw without replacement.

Words repeat a lot, so each piece of text first interns its runs of words in an
open-addressed table: keys are their 64-bit hashes, equal keys are verified byte
by byte, and the bucket is worked out once for each slot. The occurrences then
only look up their slot.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored

BUCKETS = 10_000
PIECE = 1 << 20  # bytes of text interned together
SPACE = 32
#: ASCII letters in lower case, digits, and whatever lies outside ASCII belong to words.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in LOWER])
BREAK = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: The five primes of xxHash64.
P1, P2, P3, P4, P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
))
VECTORISED = 32  # shorter keys are hashed together, longer ones one by one
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def key_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """xxHash64 of each stretch of ``data``, which must go on for 8 bytes after the last of them."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    four = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    out = P5 + lengths.astype(np.uint64)
    short = lengths < VECTORISED
    for lane in range(VECTORISED // 8 - 1):
        at = np.flatnonzero(short & (lengths >= 8 * lane + 8))
        out[at] = _turned(out[at] ^ _turned(eight[starts[at] + 8 * lane] * P2, 31) * P1, 27) * P1 + P4
    at = np.flatnonzero(lengths & 4)
    out[at] = _turned(out[at] ^ four[starts[at] + (lengths[at] & ~7)] * P1, 23) * P2 + P3
    for byte in range(3):
        at = np.flatnonzero((lengths & 3) > byte)
        out[at] = _turned(out[at] ^ data[starts[at] + (lengths[at] & ~3) + byte] * P5, 11) * P1
    out = (out ^ (out >> np.uint64(33))) * P2
    out = (out ^ (out >> np.uint64(29))) * P3
    out ^= out >> np.uint64(32)
    for at in np.flatnonzero(~short):
        out[at] = xxhash.xxh64_intdigest(data[starts[at] : starts[at] + lengths[at]])
    return out


def intern(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each stretch of ``data``, and for each slot one stretch that it holds, or -1.

    Equal stretches share a slot, different ones never do, also where their hashes agree.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    keys = key_hashes(data, starts, lengths)
    last = (1 << (2 * len(keys)).bit_length()) - 1
    owner = np.full(last + 1, -1, np.int32)
    slots = (keys & np.uint64(last)).astype(np.int64)

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = (keys[a] == keys[b]) & (lengths[a] == lengths[b])
        equal &= (eight[starts[a]] ^ eight[starts[b]]) & LOW_BYTES[np.minimum(lengths[a], 8)] == 0
        for lane in range(1, VECTORISED // 8):
            at = np.flatnonzero(equal & (lengths[a] > 8 * lane))
            x, y = starts[a[at]] + 8 * lane, starts[b[at]] + 8 * lane
            equal[at] = (eight[x] ^ eight[y]) & LOW_BYTES[np.minimum(lengths[a[at]] - 8 * lane, 8)] == 0
        for at in np.flatnonzero(equal & (lengths[a] > VECTORISED)):
            i, j, n = starts[a[at]], starts[b[at]], lengths[a[at]]
            equal[at] = np.array_equal(data[i : i + n], data[j : j + n])
        return equal

    left = np.arange(len(keys))
    while len(left):
        at = slots[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]  # where several claim a slot, one of them gets it
        left = left[~same(left, owner[at])]
        slots[left] = (slots[left] + 1) & last
    return slots, owner


def pieces(texts: list[bytes], most: int) -> Iterator[tuple[list[int], list[bytes], list[int]]]:
    """Numbers of texts, stretches of them of about ``PIECE`` bytes together, and how many words of each were already there.

    A longer text is cut between words; each further stretch repeats the last
    ``most`` - 1 words before it, so that no run of words is lost.
    """
    rows, parts, known, size = [], [], [], 0
    for row, text in enumerate(texts):
        at, before = 0, []
        while at < len(text) or not at:
            cut = BREAK.search(text, at + PIECE) if len(text) - at > PIECE else None
            end = cut.end() if cut else len(text)
            part = text[at:end]
            rows.append(row)
            parts.append(b" ".join([*before, part]))
            known.append(len(before))
            size += end - at
            if cut and most > 1:
                before = [word for word in BREAK.split(parts[-1]) if word][1 - most :]
            at = max(end, 1)
            if size >= PIECE:
                yield rows, parts, known
                rows, parts, known, size = [], [], [], 0
    if rows:
        yield rows, parts, known


def word_runs(parts: list[bytes], known: list[int], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words with one space after each; start, length and part number of each run of 1 to ``most`` words; words per part."""
    data = LOWER[np.frombuffer(b" ".join(parts) + b" ", np.uint8)]
    inside = IN_WORD[data]
    after = np.flatnonzero(~inside[1:] & inside[:-1]) + 1  # the first byte after each word
    counts = np.diff(np.searchsorted(after, np.cumsum([len(part) + 1 for part in parts])), prepend=0)
    keep = inside.copy()
    keep[after] = True
    text = np.concatenate([np.where(inside, data, SPACE)[keep], np.zeros(8, np.uint8)]).astype(np.uint8)
    ends = np.flatnonzero(text == SPACE)
    starts = np.concatenate([[0], ends + 1])[: len(ends)]
    owner = np.repeat(np.arange(len(parts)), counts)
    place = np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)
    fresh = place >= np.asarray(known)[owner]
    out = []
    for extra in range(most):
        first = np.arange(max(0, len(ends) - extra))
        first = first[(owner[first] == owner[first + extra]) & fresh[first + extra]]
        out.append((starts[first], ends[first + extra] - starts[first], owner[first]))
    return text, *(np.concatenate(column) for column in zip(*out)), counts - np.asarray(known)


def _buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each slot's key."""
    whole, filled = data.tobytes(), np.flatnonzero(owner >= 0)
    out = np.zeros(len(owner), np.int64)
    first, size = starts[owner[filled]].tolist(), lengths[owner[filled]].tolist()
    out[filled] = [zlib.crc32(whole[at : at + n]) % buckets for at, n in zip(first, size)]
    return out


def _bytes(docs: DataFrame, text_col: str, *others) -> DataFrame:
    return docs.select(*others, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def bucket_counts(docs: DataFrame, text_col: str = "text", most: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of 1 to ``most`` words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, parts, known in pieces(batch["text"].to_pylist(), most):
                data, starts, lengths, _, _ = word_runs(parts, known, most)
                slots, owner = intern(data, starts, lengths)
                times = np.bincount(slots, minlength=len(owner))
                total += np.bincount(_buckets(data, starts, lengths, owner, buckets), times, buckets).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in _bytes(docs, text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, each count raised by one, rounded down."""
    more = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def weights(docs: DataFrame, gain: np.ndarray, most: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id``, ``n_words``, ``n_features`` (runs of 1 to ``most`` words) and ``weight`` (the sum of their gains)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((3, batch.num_rows), np.int64)
            for rows, parts, known in pieces(batch["text"].to_pylist(), most):
                data, starts, lengths, part, words = word_runs(parts, known, most)
                slots, owner = intern(data, starts, lengths)
                gained = gain[_buckets(data, starts, lengths, owner, len(gain))][slots]
                features = np.bincount(part, minlength=len(parts))
                for column, values in zip(totals, (words, features, np.bincount(part, gained, len(parts)))):
                    np.add.at(column, rows, values.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, totals)], ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return _bytes(docs, text_col, F.col(id_col).alias("id")).mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def in_order(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``place`` (from 1) in an order over all of them.

    Each range partition is sorted on its own; what it needs to know of the others is how many rows they hold.
    """
    # written down, since places would change if the partitions were drawn again
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "in_order")
    part = F.shiftright("_at", 33)  # the high bits of these ids are the partition's number
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    parts = F.broadcast(sizes.select("_part", before.alias("_before")))  # one row per partition
    placed = sorted_rows.withColumn("_part", part).join(parts, "_part")
    return placed.withColumn("place", F.col("_before") + F.col("_at") - F.shiftleft("_part", 33) + 1).drop("_at", "_part", "_before")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, most: int = 1, seed: int = 2024,
    buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_features``, ``weight``, ``score``, and ``rank`` from 1 for those drawn, else null.

    Drawn are the highest scores, ``percent`` of the documents that have
    ``least_words`` words or more; of equal scores, smaller ids come first. A null or empty text has no words and a weight
    of 0. Rows that repeat an id and its text have equal scores and places next
    to each other; null ids share their noise and come first among equal scores.
    """
    gain = gains(bucket_counts(docs, text_col, most, buckets), bucket_counts(target, target_col, most, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = weights(docs, gain, most, id_col, text_col).withColumn("score", F.col("weight") + noise)
    scored = stored(scored.select("*", (F.col("n_words") >= least_words).alias("enough")), "scored")
    drawn = scored.where("enough").count() * percent // 100
    placed = in_order(scored, F.desc("enough"), F.desc("score"), F.asc("id"))
    rank = F.when(F.col("enough") & (F.col("place") <= drawn), F.col("place"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
