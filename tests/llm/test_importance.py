import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import xxhash

from ticketlens.llm import importance

TEXTS = ["The river runs. The RIVER stands", None, "", "é😀 日本語 naïve", "a" * 3000 + " b", "x-1 x_1 x1", "the\x00river", "one two three four five " * 30]


def runs(text, most):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, percent, least, most, seed, buckets=importance.BUCKETS):
    count = lambda rows: Counter(zlib.crc32(run.encode()) % buckets for text in rows for run in runs(text, most))
    s, t = count(texts), count(target)
    more = (s.total() + buckets) / (t.total() + buckets)
    gain = lambda run: math.floor(1000 * math.log((t[b := zlib.crc32(run.encode()) % buckets] + 1) / (s[b] + 1) * more))
    out = {}
    for i, text in enumerate(texts):
        weight = sum(map(gain, runs(text, most)))
        chance = (int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[i] = [len(runs(text, most)), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    order = sorted((i for i in out if len(runs(texts[i], 1)) >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[: len(order) * percent // 100], 1):
        out[i][3] = rank
    return out


def test_weights_and_draw_match_brute_force(documents, prose, monkeypatch):
    texts = TEXTS + [prose(5 + i, i % 30) for i in range(60)]
    target = [prose(200, 3), None, "river"]
    for most, piece in ((1, 1 << 20), (3, 50)):  # also in pieces that cut texts between their words
        monkeypatch.setattr(importance, "PIECE", piece)
        found = importance.resampled(documents(texts), documents(target), 30, 8, most, 7).collect()
        assert {r.doc_id: list(r)[1:] for r in found} == expected(texts, target, 30, 8, most, 7)


def test_long_texts_are_cut_without_losing_runs():
    text = " ".join(f"w{i}" for i in range(3000)).encode()
    whole = importance.word_runs([text], [0], 3)
    size, importance.PIECE = importance.PIECE, 700
    try:
        parts = list(importance.pieces([b"", text, b"end"], 3))
    finally:
        importance.PIECE = size
    assert len(parts) > 10
    assert sum(len(importance.word_runs(p, known, 3)[1]) for _, p, known in parts) == len(whole[1]) + 1


def test_hashes_and_slots():
    data = np.random.default_rng(1).integers(97, 99, 4000).astype(np.uint8)
    starts, lengths = np.arange(3000), np.arange(3000) % 70
    keys = [data[s : s + n].tobytes() for s, n in zip(starts, lengths)]
    assert importance.key_hashes(data, starts, lengths).tolist() == [xxhash.xxh64_intdigest(k) for k in keys]
    slots, owner = importance.intern(data, starts, lengths)
    assert len(set(zip(slots.tolist(), keys))) == len(set(keys)) == len(set(slots.tolist())) == (owner >= 0).sum()


def test_keys_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(importance, "key_hashes", lambda data, starts, lengths: np.full(len(starts), 9, np.uint64))
    data = np.frombuffer(b"aa ab aa " + b"x" * 40 + b"y" + b"x" * 40 + b"z" + b"\0" * 8, np.uint8)
    slots, _ = importance.intern(data, np.array([0, 3, 6, 9, 50]), np.array([2, 2, 2, 41, 41]))
    assert slots[0] == slots[2] and len(set(slots.tolist())) == 4


def test_repeated_rows_null_ids_and_empty_tables(spark, documents, prose):
    docs = spark.createDataFrame([(None, prose(30)), (None, prose(30)), (2**60 + 1, prose(30)), (2**60 + 1, prose(30))], "doc_id long, text string")
    found = importance.resampled(docs, documents([]), 100).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3, 4]
    assert [r.doc_id for r in found].count(2**60 + 1) == 2
    assert importance.resampled(docs.limit(0), documents(["a"])).count() == 0
