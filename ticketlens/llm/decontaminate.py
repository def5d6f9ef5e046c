"""Benchmark passages inside documents, also where they were slightly edited.

Every passage is looked for in windows. A window of m characters that occurs
with at most e edits shares at least m + 1 - q - q*e runs of q characters with
its copy (the q-gram lemma), and these lie in a diagonal band at most e wide:
the distance between their places in document and passage moves by one for
each inserted or deleted character. So shared runs are counted per passage and
band, bands overlapping by half, and windows that reach the bound are aligned, within
the band, one after the other until one is found.

Many passages may begin alike. So windows without edits are read off the shared
runs of all passages at once. The others must also reach the lemma's bound for runs
of three characters in a band, which the same opening alone doesn't, before anything is aligned.

Texts are compared by their letters and digits in lower case, with one space
for whatever stands between words. A passage shorter than a run must match whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import SPREAD, letters, mix

Q = 12  # characters in a run; fewer where a short passage and its edits would leave none
FINE = 3  # characters in the shorter runs
COMPARED = 1 << 20  # characters of passages compared with a text at a time
WINDOW = 100  # characters of a passage that must be found; all of a shorter one
EDITS = 0.05  # edits allowed, as a share of a window
SIEVE_BITS = 22
BLOCK_BYTES = 16 << 20  # text of the passages that one scan of the documents looks for
GAP = 32
ALIGNED = 64  # windows aligned at a time


def plain(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Letters, digits and single gaps of a text, which begins and ends with one, and the place of each in it."""
    codes, inside = letters((text or "") + " ")
    keep = inside | np.concatenate([[False], inside[:-1]])  # the first character after each word stands for the gap
    at = np.flatnonzero(keep)
    return np.concatenate([[GAP], np.where(inside, codes, GAP)[keep]]).astype(np.uint64), np.concatenate([at[:1], at]).astype(np.int64)


def limits(length: int) -> tuple[int, int, int]:
    """For a passage of ``length`` characters: those of its windows, the edits allowed in one, and the length of its runs."""
    m = min(length, WINDOW)
    most = int(m * EDITS)
    return m, most, min(Q, m // (1 + most))


def qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """Hash of the ``q`` characters from each place on, doubling the length step by step."""
    out, length, have = None, 0, codes
    for bit in range(q.bit_length()):
        if q >> bit & 1:  # lengths of the powers of two in q add up to it
            n = len(codes) - length - (1 << bit) + 1
            if n <= 0:
                return np.empty(0, np.uint64)
            out = have[:n] if out is None else out[:n] * SPREAD + have[length : length + n]
            length += 1 << bit
        if len(have) <= 1 << bit:
            have = have[:0]
        else:
            have = mix(have[: -(1 << bit)] * SPREAD + have[1 << bit :])
    return mix(out)


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, kind)


@dataclass(frozen=True)
class Runs:
    """All runs of ``q`` characters of some passages, sorted."""

    q: int
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, q: int, numbers: list[int], texts: list[np.ndarray]) -> Runs:
        grams = [qgrams(texts[n], q) for n in numbers]
        sizes = [len(g) for g in grams]
        owners, places = np.repeat(numbers, sizes), _joined([np.arange(n) for n in sizes], int)
        grams = _joined(grams, np.uint64)
        order = np.argsort(grams, kind="stable")
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[grams >> np.uint64(64 - SIEVE_BITS)] = True
        return cls(q, grams[order], owners[order], places[order], sieve)

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage number, place in the passage and place in ``codes`` of every run that both have."""
        grams = qgrams(codes, self.q)
        here = np.flatnonzero(self.sieve[grams >> np.uint64(64 - SIEVE_BITS)])
        first, last = (np.searchsorted(self.grams, grams[here], side) for side in ("left", "right"))
        times = last - first
        which = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return self.owners[which], self.places[which], np.repeat(here, times)


@dataclass(frozen=True)
class Passages:
    """Passages with their runs, by the length of these."""

    ids: list
    texts: list[np.ndarray]
    sizes: np.ndarray
    runs: list[Runs]
    flat: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Passages:
        codes = [plain(text)[0] for text in texts]
        # gaps at both ends only count where the passage is shorter than a run
        codes = [c if len(c) < Q + 2 else c[1:-1] for c in codes]
        by_q: dict[int, list[int]] = {}
        for number, c in enumerate(codes):
            if len(c) > 2:
                by_q.setdefault(limits(len(c))[2], []).append(number)
        runs = [Runs.of(q, numbers, codes) for q, numbers in by_q.items()]
        return cls(ids, codes, np.array([len(c) for c in codes], int), runs, _joined(codes, np.uint64).astype(np.uint32))

    def plausible(self, owner: np.ndarray, diagonal: np.ndarray, codes: np.ndarray, q: int) -> np.ndarray:
        """Passages that share enough runs of ``q`` characters with a text in some band, and enough of ``FINE`` characters in the same band."""
        padding = int(self.sizes.max()) + 4 * WINDOW
        text = np.pad(codes.astype(np.uint32), padding)
        windows = np.minimum(self.sizes, WINDOW)
        edits = (windows * EDITS).astype(int)
        out = []
        for most in np.unique(edits[owner]):
            own, width = edits[owner] == most, most + 1
            for shift in (0, width) if most else ():
                key = owner[own] * (1 << 32) + (diagonal[own] + shift) // (2 * width) + (1 << 31)
                key, times = np.unique(key, return_counts=True)
                number, band = key >> 32, (key & 0xFFFFFFFF) - (1 << 31)
                enough = times >= np.maximum(1, windows[number] + 1 - q * width)
                number, left = number[enough], band[enough] * 2 * width - shift
                cuts = np.flatnonzero(np.diff(np.cumsum(self.sizes[number]) // COMPARED)) + 1
                for some, ahead in zip(np.split(number, cuts), np.split(left, cuts)):
                    if len(some):
                        out.append(some[self._fine_runs(some, ahead, text, padding, 2 * width) >= windows[some] + 1 - FINE * width])
        return np.unique(_joined(out, int))

    def _fine_runs(self, number: np.ndarray, ahead: np.ndarray, text: np.ndarray, padding: int, width: int) -> np.ndarray:
        """The most runs of ``FINE`` characters that a window of each passage shares with ``text`` in a band from ``ahead`` on."""
        sizes, m = self.sizes[number], np.minimum(self.sizes[number], WINDOW)
        begin = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        letter = self.flat[inside + np.repeat((np.cumsum(self.sizes) - self.sizes)[number], sizes)]
        there = np.clip(inside + np.repeat(ahead, sizes) + padding, 0, len(text) - width - 1)
        shared = np.zeros(len(letter) + 1, int)
        for step in range(width):
            same = letter == text[there + step]
            shared[1 : len(same) - FINE + 2] |= same[:-2] & same[1:-1] & same[2:]
        known = np.cumsum(shared)
        starts = sizes - m + 1
        first = np.cumsum(starts) - starts
        window = np.repeat(begin - first, starts) + np.arange(starts.sum())
        return np.maximum.reduceat(known[window + np.repeat(m, starts) - FINE + 1] - known[window], first)


def edits(needle: np.ndarray, region: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn ``needle`` into a stretch of ``region``, and where the stretch ends; ``most`` + 1 if it takes more.

    With two dimensions, each column of ``needle`` is aligned with the same column of ``region``.
    """
    steps = np.arange(len(region) + 1, dtype=np.int32).reshape(-1, *[1] * (region.ndim - 1))
    costs = np.zeros((len(region) + 1, *region.shape[1:]), np.int32)
    for i, letter in enumerate(needle, 1):
        new = np.empty_like(costs)
        new[0] = i
        np.minimum(costs[:-1] + (region != letter), costs[1:] + 1, out=new[1:])
        costs = np.minimum.accumulate(new - steps, axis=0) + steps
        if costs.min() > most:
            break
    return np.minimum(costs.min(axis=0), most + 1), costs.argmin(axis=0)


def _unedited(owner: np.ndarray, place: np.ndarray, here: np.ndarray, sizes: np.ndarray, q: int) -> dict[int, int]:
    """For each passage of which a whole window stands in the text without edits, where the first such window starts."""
    order = np.lexsort((place, here - place, owner))
    owner, place, here = owner[order], place[order], here[order]
    goes_on = (np.diff(owner) == 0) & (np.diff(here - place) == 0) & (np.diff(place) == 1)
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    lengths = np.diff(first, append=len(owner))
    whole = first[lengths >= np.minimum(sizes[owner[first]], WINDOW) + 1 - q]
    whole = whole[np.argsort(here[whole], kind="stable")]
    numbers, at = np.unique(owner[whole], return_index=True)
    return dict(zip(numbers.tolist(), here[whole[at]].tolist()))


def find_passages(text: str | None, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """Passage number, start, end and edits for each passage that ``text`` holds a window of; the best of the found windows, which are half a window apart."""
    codes, at = plain(text)
    for runs in passages.runs:
        owner, place, here = runs.shared(codes)
        if not len(owner):
            continue
        found = {}
        for number, start in _unedited(owner, place, here, passages.sizes, runs.q).items():
            found[number] = start, start + min(len(passages.texts[number]), WINDOW), 0
        rest = ~np.isin(owner, list(found))
        owner, place, here = owner[rest], place[rest], here[rest]
        for number in passages.plausible(owner, here - place, codes, runs.q):
            needle, own = passages.texts[number], owner == number
            m, most, q = limits(len(needle))
            best = _best(codes, here[own], place[own], needle, m, most, max(1, m + 1 - q - q * most), q)
            if best:
                found[int(number)] = best
        for number, (start, end, cost) in sorted(found.items()):
            if len(passages.texts[number]) < Q + 2 and passages.texts[number][0] == GAP:
                start, end = start + 1, end - 1  # whole words, without the gaps around them
            yield number, int(at[start]), int(at[end - 1]) + 1, cost


def _windows(here: np.ndarray, place: np.ndarray, last: int, m: int, most: int, bound: int, q: int, rest: bool) -> Iterator[tuple[np.ndarray, int]]:
    """For each band, starts of the windows that share ``bound`` q-grams or more, and how far on in the text their regions start.

    Those that start with a shared q-gram; with ``rest``, all others.
    """
    width = most + 1
    for shift in (0, width):  # bands 2 * width wide, the second row of them moved by width
        band = (here - place + shift) // (2 * width)
        order = np.lexsort((place, band))
        bands, first, sizes = np.unique(band[order], return_index=True, return_counts=True)
        for k in np.flatnonzero(sizes >= bound):
            places = place[order[first[k] : first[k] + sizes[k]]]
            begin = np.unique(np.minimum(places, last))
            if rest:
                begin = np.setdiff1d(np.arange(max(0, places[0] - m + q), min(last, places[-1]) + 1), begin)
            shared = np.searchsorted(places, begin + m - q, "right") - np.searchsorted(places, begin)
            yield begin[shared >= bound], int(bands[k]) * 2 * width - shift - most


def _best(codes: np.ndarray, here: np.ndarray, place: np.ndarray, needle: np.ndarray, m: int, most: int, bound: int, q: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best window of one passage among its shared q-grams."""
    best = None
    codes = np.append(codes, np.uint64(0))  # stands for all that follows the text
    inside, around = np.arange(m)[:, None], np.arange(m + 2 * (most + 1) + 2 * most)[:, None]
    for rest in (False, True):
        for left, ahead in _windows(here, place, len(needle) - m, m, most, bound, q, rest):
            size = 1
            while len(left):
                now = left[:size]
                from_ = np.maximum(0, now + ahead)
                costs, ends = edits(needle[now + inside], codes[np.minimum(from_ + around, len(codes) - 1)], most)
                hits = np.flatnonzero(costs <= most)
                if not len(hits):
                    left, size = left[size:], min(2 * size, ALIGNED)
                    continue
                k = hits[0]
                if best is None or costs[k] < best[2]:
                    end = int(from_[k] + ends[k])
                    best = max(0, end - m), end, int(costs[k])
                    if not best[2]:
                        return best
                left, size = left[left >= now[k] + m // 2], 1  # half a window on at least from one that was found
        if best:
            break
    return best


def passage_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Passages]:
    """All passages, in blocks of about half of ``BLOCK_BYTES`` of text; ids as text."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    blocks = 1 + 2 * (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield Passages.of([r["item"] for r in part], [r["text"] for r in part])


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark passage is found, with all their columns.

    Rows are judged where they are, so ids may be null or repeated.
    """

    def clean(docs: DataFrame, passages: Passages) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
                yield batch.filter(pa.array([next(find_passages(text, passages), None) is None for text in texts], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    return reduce(clean, passage_blocks(benchmark, item_col, item_text_col), docs)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``, ``item_col``, ``start``, ``end`` (code points) and ``edits``.

    A passage without letters and digits, an empty or a null one is never
    found. Repeated rows are reported as often. Items are looked for in blocks
    of bounded size, each with a scan of its own; usually there is one.
    """
    # Ids go through Python as text: a frame with a null among whole numbers would round large ones.
    kinds = {id_col: docs.schema[id_col].dataType, item_col: benchmark.schema[item_col].dataType}
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))

    def search(passages: Passages) -> DataFrame:
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(i, passages.ids[n], *rest) for i, text in zip(batch["id"], batch["text"]) for n, *rest in find_passages(text, passages)]
                yield pd.DataFrame(found, columns=["id", "item", "start", "end", "edits"])

        return rows.mapInPandas(find, "id string, item string, start long, end long, edits int")

    found = reduce(DataFrame.unionByName, map(search, passage_blocks(benchmark, item_col, item_text_col)))
    ids = [F.col(name).cast(kind).alias(column) for name, (column, kind) in zip(("id", "item"), kinds.items())]
    return found.select(*ids, "start", "end", "edits")
