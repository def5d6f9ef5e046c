"""Similarity join of texts on their word n-grams: which texts share at least 0.8 of their five-word runs.

A text's n-grams give one MinHash signature for each tree of a forest. Put in
order, the signatures of a tree form a trie: texts that share the first values
lie under one node. The prefixes that must match are shortened from whole signatures until the
wanted share of pairs meets in some tree, even if all pairs are only just similar enough. So the
share holds for any data. All texts at a node are then compared
exactly, inside one task, so pairs never become rows.

* Texts with equal n-grams are one node of the join, counted but not paired.
* Nodes with the same texts in several trees are compared once; a pair that
  meets in several trees counts in the first.
* A node with many texts is split into blocks, and each two blocks meet in a
  task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.components import components
from ticketlens.llm.tables import stored
from ticketlens.llm.words import shingles

TREES = 16
DEPTH = 7  # values of a signature
RECALL = 0.995  # share of the pairs that must meet if all were just similar enough
BLOCK = 1_000_000  # n-grams compared in one task, each text counting as OVERHEAD more
OVERHEAD = 500
COLUMNS = 4096  # n-grams compared at a time


def met(similarity: float, length: int, trees: int = TREES) -> float:
    """Chance that two texts of the given similarity share a prefix of ``length`` values in some tree."""
    return 1 - (1 - similarity**length) ** trees


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix by which at least ``recall`` of the pairs of this similarity meet; more similar ones meet more often."""
    return next((n for n in range(DEPTH, 1, -1) if met(similarity, n) >= recall), 1)


def signature(grams: np.ndarray) -> np.ndarray:
    """The MinHash signatures of a text in all trees, one after the other."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
    grams = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(grams), 2048):  # a piece that stays in the processor's cache
        np.minimum(least, (grams[at : at + 2048] * factors[:, None] + shifts[:, None]).min(axis=1), out=least)
    return least


def _prefixes(length: int):
    """For each tree, a hash of the first ``length`` values of the column ``signature``; none for a text without n-grams."""
    start = lambda tree: F.substring("signature", 1 + 4 * DEPTH * tree, 4 * length)
    return F.when(F.col("size") > 0, F.array(*(F.xxhash64(start(tree)) for tree in range(TREES)))).otherwise(F.array().cast("array<long>"))


def _sketches(size: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingles(text, size)
                rows.append((blake2b(grams.tobytes(), digest_size=16).digest(), len(grams), signature(grams).tobytes()))
            yield pd.DataFrame(rows, columns=["grams_key", "size", "signature"]).assign(id=batch["id"].to_numpy(), text_hash=batch["text_hash"].to_numpy())

    return sketch


def _grams(size: int):
    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                found = [shingles(text, size) for text in part["text"]]
                right = [blake2b(g.tobytes(), digest_size=16).digest() == key for g, key in zip(found, part["grams_key"])]
                yield part.drop(columns=["text"]).assign(grams=[g.view(np.int64) for g in found])[right]

    return grams


def _shared(texts: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two texts have in common."""
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, column, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1  # n-grams of one text only are left out
    keep = times[column] > 1
    owners, column = owners[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(texts), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        has[owners[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    return shared


def _links(similarity: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("grams_key").sort_values("grams_key")
        sizes, shared = group["size"].to_numpy(), _shared(list(group["grams"]))
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
        np.fill_diagonal(linked, False)
        block, tree = group["block"].to_numpy(), int(group["tree"].iloc[0])
        if group["i"].iloc[0] != group["j"].iloc[0]:
            linked &= block[:, None] != block
        signature = np.stack(group["prefixes"])
        for earlier in range(tree):
            linked &= signature[:, None, earlier] != signature[:, earlier]
        root = np.arange(len(group))
        while True:  # the first text that each can be reached from
            lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        copies = group["copies"].to_numpy()
        out = pd.DataFrame({"grams_key": group["grams_key"], "root": group["grams_key"].to_numpy()[root], "documents": linked @ copies, "texts": linked.sum(axis=1)})
        return out[out["texts"] > 0]

    return links


def similar_documents(docs: DataFrame, similarity: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``class_id``, ``n_links`` and ``n_linked_texts``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word runs is at least ``similarity``; case and punctuation don't
    count. A class holds what is linked directly or through others, and is
    named by its least id. ``n_links`` counts the other documents linked to
    this one, ``n_linked_texts`` the different texts among them.

    A text with fewer words is one run. Texts without words (null, empty) are
    copies of each other. Ids must be of an integer or text type. Null ids are
    left out when a class is named, unless it has no others; rows that repeat an id count on their own.
    """
    kind = docs.schema[id_col].dataType
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Ids go through Python as text: a frame with a null among whole numbers would round large ones.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sketches = stored(rows.mapInPandas(_sketches(size), "grams_key binary, size int, signature binary, id string, text_hash long"), "ngram_sketches")
    texts = stored(
        sketches.groupBy("grams_key").agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("from"),
            F.min(F.col("id").cast(kind)).alias("least_id"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
        ),
        "ngram_texts",
    )
    texts = texts.withColumn("prefixes", _prefixes(prefix_length(similarity)))
    members = texts.select("grams_key", "size", F.posexplode("prefixes").alias("tree", "prefix"))
    nodes = members.groupBy("tree", "prefix").agg(
        F.count("*").alias("n"), F.sum(F.col("size") + OVERHEAD).alias("work"), F.bit_xor(F.xxhash64("grams_key")).alias("who"), F.min("grams_key").alias("first_text")
    )
    nodes = nodes.where("n > 1").groupBy("n", "work", "who", "first_text").agg(F.min(F.struct("tree", "prefix")).alias("node"))
    nodes = nodes.select("node.*", F.ceil(F.col("work") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("grams_key"), F.col("blocks"))
    places = members.join(nodes, ["tree", "prefix"]).select("grams_key", F.struct("tree", "prefix", "blocks", block.alias("block")).alias("place"))
    wanted = places.groupBy("grams_key").agg(F.collect_list("place").alias("places"))  # one place per tree at most
    wanted = texts.join(wanted, "grams_key").select(F.col("from.id").alias("from_id"), F.col("from.text_hash").alias("from_hash"), "grams_key", "size", "copies", "prefixes", "places")
    source = (F.col("text_hash") == F.col("from_hash")) & F.col("id").eqNullSafe(F.col("from_id"))
    grams = rows.join(wanted, source).select("text", *wanted.columns[2:]).mapInPandas(
        _grams(size),
        "grams_key binary, size int, copies long, prefixes array<long>, places array<struct<tree:int,prefix:long,blocks:long,block:long>>, grams array<long>",
    )
    meeting = grams.select("*", F.explode("places").alias("place")).select(
        "grams_key", "size", "copies", "prefixes", "grams", "place.*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("place.blocks") - 1)).alias("other")
    )
    meeting = meeting.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    found = stored(
        meeting.groupBy("tree", "prefix", "i", "j").applyInPandas(_links(similarity), "grams_key binary, root binary, documents long, texts long"), "ngram_links"
    )
    counts = found.groupBy("grams_key").agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
    classes = components(found.select(F.col("grams_key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "grams_key")
    named = texts.select("grams_key", "least_id", "copies").join(counts, "grams_key", "left").join(classes, "grams_key", "left")
    named = named.withColumn("component", F.coalesce("component", "grams_key"))
    names = named.groupBy("component").agg(F.min("least_id").alias("class_id"))
    named = named.join(names, "component").select(
        "grams_key",
        "class_id",
        (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links"),
        F.coalesce("texts", F.lit(0)).cast("long").alias("n_linked_texts"),
    )
    return sketches.join(named, "grams_key").select(F.col("id").cast(kind).alias(id_col), "class_id", "n_links", "n_linked_texts")
