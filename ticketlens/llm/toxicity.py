"""Toxicity of texts: embeddings of character n-grams, averaged for each word and fed to a linear softmax.

Embeddings and classifier are trained together in numpy. A misspelt or unseen
word still shares most of its n-grams with words that were learned. A text's
score is the mean over its most toxic words, so that a few insults in a long
text are not averaged away.

Labels belong to whole texts, and most words of a toxic text are harmless.
Each training pass therefore learns from those words of a toxic text that the
pass before found most toxic (at first: those whose n-grams are most typical
of toxic texts), and from all words of harmless texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketlens.llm.words import letters, mix

SIZES = (4, 5, 6)  # n-gram lengths; a word's first and last letter are marked by the gap beside it
BITS = 17  # n-grams share 2**17 embeddings
GAP = 32
NEUTRAL = 4  # added to a word's n-grams, to keep a short one near the middle
SHARE = 60  # one word in so many makes up the most toxic part of a text
MULTIPLIER = np.uint64(0x100000001B3)


def subwords(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Embedding rows of all n-grams of ``text``, the word each belongs to, and the number of words."""
    codes, inside = letters(text)
    keep = inside | np.concatenate([inside[1:], [False]])  # of each gap, only the last character before a word
    codes = np.concatenate([[GAP], np.where(inside, codes, GAP)[keep], [GAP]]).astype(np.uint64)
    gaps = np.cumsum(codes == GAP)
    rows, owners = [], []
    hashes = codes
    for size in range(2, max(SIZES) + 1):
        hashes = hashes[: len(codes) - size + 1] * MULTIPLIER + codes[size - 1 :]
        if size in SIZES and len(hashes):
            one_word = gaps[1 : len(hashes) + 1] == gaps[size - 2 : len(hashes) + size - 2]
            one_word &= codes[1 : len(hashes) + 1] != GAP
            rows.append((mix(hashes[one_word]) >> np.uint64(64 - BITS)).astype(np.int64))
            owners.append(gaps[1 : len(hashes) + 1][one_word] - 1)
    if not rows or not sum(map(len, rows)):
        return np.empty(0, np.int64), np.empty(0, np.int64), 0
    owners = np.concatenate(owners)
    return np.concatenate(rows), owners, int(owners.max()) + 1


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each n-gram's share in the log-odds, and how the log-odds of a text's worst words become a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def odds(self, text: str | None) -> float:
        """Log-odds of the most toxic words; 0 for a text without n-grams."""
        rows, owners, n = subwords(text or "")
        if not n:
            return 0.0
        return _pooled(_word_odds(rows, owners, n, self.weights))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.odds(text) + self.offset, -30, 30))))

    def column(self, text: Column) -> Column:
        """Toxicity of a text column, from 0 to 1; a null text counts as empty."""

        @pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return texts.map(self.score, na_action=None).astype(float)

        return scores(text)


def _calibrate(highest: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on each text's highest log-odds, slightly regularised."""
    scale = max(float(highest.std()), 1e-6)
    x, w = np.column_stack([highest / scale, np.ones(len(highest))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + 1e-2 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(w[0] / scale), float(w[1])


def _word_odds(rows: np.ndarray, owners: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each word's n-grams, with ``NEUTRAL`` more of weight 0."""
    return np.bincount(owners, weights[rows], n) / (np.bincount(owners, minlength=n) + NEUTRAL)


def _worst(odds: np.ndarray) -> np.ndarray:
    """Places of a text's most toxic words: one in ``SHARE``, and 3 at least."""
    k = min(len(odds), max(3, len(odds) // SHARE))
    return np.argpartition(odds, len(odds) - k)[len(odds) - k :]


def _pooled(odds: np.ndarray) -> float:
    return float(odds[_worst(odds)].mean())


def _contrast(texts: list[tuple], toxic: np.ndarray, doubt: float = 5.0) -> np.ndarray:
    """For each n-gram, the log-ratio of its shares of toxic and harmless texts; ``doubt`` texts of the rarer kind are added to both."""
    found, kinds = np.zeros((2, 1 << BITS)), np.bincount(toxic.astype(int), minlength=2)
    for (rows, _, _), label in zip(texts, toxic):
        found[int(label), np.unique(rows)] += 1
    harmless, bad = found / kinds[:, None] + doubt / kinds.min()
    return np.log(bad / harmless).astype(np.float32)


def train(texts: list[str], toxic: list[int], dims: int = 8, passes: int = 4, rate: float = 0.2, seed: int = 7) -> ToxicityModel:
    """Fit the model to labelled texts. With one label only (or none), every text gets that label's score (or 0)."""
    known = [(*subwords(text), label) for text, label in zip(texts, toxic)]
    known = [(rows.astype(np.int32), owners.astype(np.int32), n, label) for rows, owners, n, label in known if n]
    toxic = np.array([x[3] for x in known], float)
    texts = [x[:3] for x in known]
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 30.0 if toxic.any() else -30.0)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, dims))
    outputs, bias = rng.normal(0, 0.3, (dims, 2)), np.zeros(2)
    steps = np.full(1 << BITS, 1e-14)  # sums of squared gradients, for AdaGrad
    weights = _contrast(texts, toxic)
    for _ in range(passes):
        odds = [_word_odds(*text, weights) for text in texts]
        highest = np.array([_pooled(x) for x in odds])
        sure = highest > np.quantile(highest[toxic == 0], 0.95)  # other toxic texts don't show why they are
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
            rows, parts, labels, at = [], [], [], 0
            for i in batch:
                r, s, n = texts[i]
                if toxic[i]:
                    if not sure[i]:
                        continue
                    worst, places = _worst(odds[i]), np.full(n, -1)
                    places[worst], n = np.arange(len(worst)), len(worst)
                    r, s = r[places[s] >= 0], places[s][places[s] >= 0]
                rows.append(r)
                parts.append(s + at)
                labels.append(np.full(n, toxic[i]))
                at += n
            if not at:
                continue
            rows, parts, labels = np.concatenate(rows), np.concatenate(parts), np.concatenate(labels)
            counts = (np.bincount(parts, minlength=at) + NEUTRAL)[:, None]
            means = np.column_stack([np.bincount(parts, vectors[rows, d], at) for d in range(dims)]) / counts
            logits = means @ outputs + bias
            toxicity = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
            balance = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
            error = ((toxicity - labels) * balance)[:, None] * np.array([[-1, 1]])
            pull = error @ outputs.T / counts
            slopes = np.column_stack([np.bincount(rows, pull[parts, d], 1 << BITS) for d in range(dims)])
            steps += (slopes**2).sum(1)
            vectors -= rate * slopes / np.sqrt(steps)[:, None]
            outputs -= rate * means.T @ error
            bias -= rate * error.sum(0)
        weights = (vectors @ (outputs[:, 1] - outputs[:, 0]) + (bias[1] - bias[0])).astype(np.float32)
    highest = np.array([_pooled(_word_odds(*text, weights)) for text in texts])
    return ToxicityModel(weights, *_calibrate(highest, toxic))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, longest: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``per_label`` labelled texts of each label, each of at most ``longest`` characters.

    Which ones is decided by a hash of the id. Rows with a null label or text
    are left out.
    """
    ids = [
        labels.where(F.col(label_col) == label).select(id_col, F.col(label_col).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(per_label)
        for label in (0, 1)
    ]
    sample = F.broadcast(ids[0].unionByName(ids[1]))  # 2 * per_label ids at most
    texts = docs.select(id_col, F.col(text_col).alias("text")).where(F.length("text") <= longest)
    rows = texts.join(sample, id_col).orderBy(id_col).limit(2 * per_label).select("text", "label").toPandas()
    return train(rows["text"].tolist(), rows["label"].tolist())
