"""Secrets in texts: known forms by pattern, and other strings that a battery of tests can't tell from random ones.

Keys and tokens are drawn at random from the alphabet of an encoding; words,
names and paths are not. Every long unbroken string is tested, over the
alphabet it seems to use, for

* uniform letters (chi-squared over as many equal parts of the alphabet as its length fills),
* the number of runs above and below the middle of the alphabet,
* correlation between neighbouring letters.

Together they give the chance p that a random string looks as irregular.
Random strings spread evenly over p and others gather near 0, but short ones
of both kinds overlap. So for each class of lengths the corpus itself tells how
many of its different strings are random, and the least p is chosen from which
on the share of others among the reported ones stays below the wanted rate.

Every text is read by SQL expressions only; what reaches the driver is a
histogram of p for each class of lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored
from ticketlens.llm.text_spans import spans

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
#: Encodings from the narrowest alphabet on; a string has the first that covers it.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FALSE_RATE = 0.1  # wanted share of strings that aren't random among those reported
LEAST_P = 0.01
EVEN_FROM = 0.5  # p from which on nearly all strings are random ones
BINS = 50
ENOUGH = 100  # strings from which a threshold can be told


def _chance(z: Column) -> Column:
    """Chance that a normal variable exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.070566 * z * z * z, F.lit(-30.0)), F.lit(30.0))))


def random_chance(value: Column) -> Column:
    """Chance that a random string over the same alphabet looks at least as irregular as ``value``."""
    alphabet = F.coalesce(
        *(F.when(F.translate(value, letters, "") == "", F.lit(letters)) for letters in ALPHABETS.values()), F.lit(ALPHABETS["base64"])
    )
    plain = F.translate(value, "-_", "+/")
    length = lambda s: F.char_length(s).cast("double")
    # each step is an array of one, so that what it works out is worked out once
    step = F.array(F.struct(F.filter(F.split(plain, ""), lambda c: c != "").alias("chars"), alphabet.alias("alphabet")))
    step = F.transform(step, lambda s: F.struct(
        F.transform(s["chars"], lambda c: (F.call_function("locate", c, s["alphabet"]) - 0.5) / length(s["alphabet"])).alias("x"),
        F.size(s["chars"]).cast("double").alias("n"),
        F.greatest(F.lit(2), F.least(F.lit(10), F.floor(F.size(s["chars"]) / 5))).cast("int").alias("parts"),
    ))
    pairs = lambda x: F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
    total = lambda a, f: F.aggregate(a, F.lit(0.0), lambda t, v: t + f(v))
    step = F.transform(step, lambda s: F.struct(
        s["n"].alias("n"),
        (s["parts"] - 1.0).alias("free"),
        F.aggregate(
            F.sequence(F.lit(0), s["parts"] - 1), F.lit(0.0),
            lambda t, k: t + F.pow(F.size(F.filter(s["x"], lambda v: F.floor(v * s["parts"]) == k)) - s["n"] / s["parts"], F.lit(2)) * s["parts"] / s["n"],
        ).alias("chi"),
        total(s["x"], lambda v: (v >= 0.5).cast("double")).alias("high"),
        total(pairs(s["x"]), lambda v: ((v["a"] >= 0.5) != (v["b"] >= 0.5)).cast("double")).alias("turns"),
        total(pairs(s["x"]), lambda v: (v["a"] - 0.5) * (v["b"] - 0.5) * 12).alias("serial"),
    ))

    def combined(s: Column) -> Column:
        spread = 2 / (9 * s["free"])
        uniform = _chance((F.pow(s["chi"] / s["free"], F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread))
        expected = 2 * s["high"] * (s["n"] - s["high"]) / s["n"]
        deviation = F.sqrt(F.greatest(expected * (expected - 1) / (s["n"] - 1), F.lit(0.25)))
        runs = 2 * _chance(F.abs(s["turns"] - expected) / deviation)
        serial = 2 * _chance(F.abs(s["serial"]) / F.sqrt(s["n"] - 1))
        half = -F.log(uniform) - F.log(runs) - F.log(serial)  # Fisher's method with three tests
        return F.least(F.exp(-half) * (1 + half + half * half / 2), F.lit(1.0))

    return F.transform(step, combined)[0]


def length_class(n: Column) -> Column:
    """Lengths by half powers of two: 20 to 22, 23 to 31, 32 to 45 and so on."""
    return F.floor(F.log2(n.cast("double")) * 2).cast("int")


def least_chance(counts: np.ndarray, false_rate: float = FALSE_RATE) -> float:
    """The p from which on a string counts as random, from the number of strings in each of ``BINS`` equal parts of p; above 1 if none does."""
    start = np.arange(BINS) / BINS
    reported = counts[::-1].cumsum()[::-1]
    random = counts[start >= EVEN_FROM].sum() / (1 - EVEN_FROM) * (1 - start)
    good = start[(random >= (1 - false_rate) * reported) & (random > 0)]
    return max(float(good[0]), LEAST_P) if len(good) else 2.0


def thresholds(strings: DataFrame, false_rate: float = FALSE_RATE) -> dict[int, float]:
    """``least_chance`` for each class of lengths in ``strings`` (``n``, ``p``), which should be distinct.

    A class with fewer than ``ENOUGH`` strings takes in as many classes on both sides as it needs to have them.
    """
    place = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    counts: dict[int, np.ndarray] = {}
    for row in strings.groupBy(length_class(F.col("n")).alias("class"), place.alias("bin")).agg(F.count("*").alias("strings")).collect():
        counts.setdefault(row["class"], np.zeros(BINS, int))[row["bin"]] = row["strings"]
    out = {}
    for own in counts:
        for reach in sorted({abs(c - own) for c in counts}):
            near = sum(n for c, n in counts.items() if abs(c - own) <= reach)
            if near.sum() >= ENOUGH:
                break
        out[own] = least_chance(near, false_rate)
    return out


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_rate: float = FALSE_RATE) -> DataFrame:
    """Columns ``id_col`` and ``found``, one row per row of ``docs``.

    ``found`` is an array of structs (start, rank, kind, end, p) by
    start, then kind in the order of ``KINDS``; empty for a null text. It says where secrets stand,
    and neither it nor what is written on the way holds them. Random
    strings that overlap a span of another kind are not repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    enough = lambda v: F.char_length(F.regexp_extract(v, ASSIGN, 2)) >= 8
    base = F.concat(spans(text, "assign", ASSIGN, enough), spans(text, "access", ACCESS), spans(text, "hex", HEX))
    place = lambda s: (s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    scanned = docs.select(F.col(id_col).alias("id"), F.transform(base, lambda s: F.struct(*place(s))).alias("base"), spans(text, "random", STRING).alias("strings"))
    apart = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    tested = F.transform(apart, lambda s: F.struct(*place(s), F.xxhash64(s["value"]).alias("hash"), random_chance(s["value"]).alias("p")))
    scanned = stored(scanned.select("id", "base", tested.alias("strings")), "secret_strings")
    strings = scanned.select(F.explode("strings").alias("s")).select((F.col("s.end") - F.col("s.start")).alias("n"), "s.p", "s.hash")
    least = thresholds(strings.distinct(), false_rate)  # copied texts say nothing new
    limits = F.create_map(*(F.lit(x) for pair in {-1: 2.0, **least}.items() for x in pair))
    random = F.filter("strings", lambda s: s["p"] >= F.element_at(limits, length_class(s["end"] - s["start"])))

    def ranked(s: Column, p: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int")
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"), p.alias("p"))

    found = F.concat(F.transform("base", lambda s: ranked(s, F.lit(None).cast("double"))), F.transform(random, lambda s: ranked(s, s["p"])))
    return scanned.select(F.col("id").alias(id_col), F.array_sort(found).alias("found"))
