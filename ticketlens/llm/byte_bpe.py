"""Byte-level BPE: texts to token ids with a given vocabulary, and ids back to bytes.

Texts are cut into overlapping chunks, which are split into pre-tokens and
encoded. A short text is a single chunk; the chunks of a longer one are dealt to different tasks. Each cut is
then closed at the first place in the overlap where both chunks start a
pre-token: the split pattern never looks back, so from there on they agree.
A pre-token is encoded on its own, so the ids of the pieces add up to those
of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: How this vocabulary's texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words with what clings to them, and white space. The vocabulary's pattern always splits here too, whatever it counts as letters.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PRE_TOKEN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")  # every chunk starts a new pre-token after it
CHUNK = 16_384
OVERLAP = 64
LOOK_AHEAD = 3  # a pre-token is settled once this many characters after its start and one after its end are known
KNOWN = 300_000  # pre-tokens whose ids a task remembers
CHUNK_SCHEMA = "id string, text_key binary, part long, at long, chunk string"
PIECE_SCHEMA = "id string, text_key binary, copies long, part long, ids array<int>, heads array<long>, head_ids array<int>, tails array<long>, tail_ids array<int>"


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file (token in base64, rank); without a path, the multilingual one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a vocabulary file's content, and the bytes of each id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = np.full(max(table.values()) + 1, b"", object)
    tokens[list(table.values())] = list(table)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), tokens


def small(batches: Iterator[pd.DataFrame], rows: int = 200) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that a task holds few results at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str]]:
    """Start and text of each chunk; neighbours share the end of a word and at least ``overlap`` characters before it."""
    at = 0
    while at < len(text):
        word = WORD_END.search(text, at + size)
        end = min(len(text), word.end() + LOOK_AHEAD + 1) if word else len(text)
        yield at, text[at:end]
        at = max(at + 1, word.end() - overlap) if word and end < len(text) else len(text)


class Encoded(dict):
    """The ids of pre-tokens, worked out when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.encoder = vocabulary(ranks)[0]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= KNOWN:
            self.clear()
        ids = tuple(self.encoder.encode_ordinary(piece))
        self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _encoded(ranks: bytes) -> Encoded:
    return Encoded(ranks)


def split_chunk(chunk: str, ranks: bytes) -> tuple[list[str], list[tuple[int, ...]]]:
    """The pre-tokens of a chunk, and the token ids of each."""
    pieces = PRE_TOKEN.findall(chunk)
    return pieces, list(map(_encoded(ranks).__getitem__, pieces))


def flat(ids: list[tuple[int, ...]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int32)


def starts(pieces: list[str], ids: list[tuple[int, ...]], at: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the pre-tokens of a chunk from ``at`` start in the whole text, and how many of the chunk's ids come before each."""
    return at + np.cumsum([0, *map(len, pieces)])[:-1], np.cumsum([0, *map(len, ids)])[:-1]


def stitch(parts: list[tuple[np.ndarray, dict[int, int], dict[int, int]]]) -> np.ndarray:
    """One text's ids from its chunks' ids and the pre-token starts (with their places among the ids) near both ends."""
    out, begin = [], 0
    for i, (ids, _, tail) in enumerate(parts):
        if i + 1 == len(parts):
            out.append(ids[begin:])
            break
        heads = parts[i + 1][1]
        meet = min(start for start in tail if start in heads)
        out.append(ids[begin : tail[meet]])
        begin = heads[meet]
    return np.concatenate(out) if out else np.empty(0, np.int32)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``ids`` (array of int), one row per row of ``docs``, without special tokens.

    A null or empty text has no ids. Strings that look like special tokens are
    ordinary text. Rows that repeat an id and its text stay as many.
    """
    # Ids go through Python as text: a frame with a null among whole numbers would round large ones.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            yield pd.DataFrame({"id": batch["id"], "ids": [flat(split_chunk(text, ranks)[1]) for text in batch["text"]]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, key, text in zip(batch["id"], batch["text_key"], batch["text"]):
                for part, (at, chunk) in enumerate(chunks(text)):
                    yield pd.DataFrame({"id": [i], "text_key": [key], "part": [part], "at": [at], "chunk": [chunk]})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            out = []
            for row in batch.itertuples():
                found, ids = split_chunk(row.chunk, ranks)
                begin, before = starts(found, ids, row.at)
                end = row.at + len(row.chunk)
                head = begin < row.at + 2 * OVERLAP + LOOK_AHEAD
                tail = (begin >= end - 2 * OVERLAP - LOOK_AHEAD) & (begin <= end - LOOK_AHEAD)
                out.append((row.id, row.text_key, row.copies, row.part, flat(ids), begin[head], before[head], begin[tail], before[tail]))
            yield pd.DataFrame(out, columns=["id", "text_key", "copies", "part", "ids", "heads", "head_ids", "tails", "tail_ids"])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        ids = stitch([(r.ids, dict(zip(r.heads, r.head_ids)), dict(zip(r.tails, r.tail_ids))) for r in parts.itertuples()])
        return pd.DataFrame({"id": parts["id"].iloc[:1], "copies": parts["copies"].iloc[:1], "ids": [ids]})

    short = rows.where(~is_long).mapInPandas(single, "id string, ids array<int>")
    cuts = rows.where(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256))).mapInPandas(cut, CHUNK_SCHEMA)
    spread = cuts.groupBy("id", "text_key", "part").agg(F.first("at").alias("at"), F.first("chunk").alias("chunk"), F.count("*").alias("copies"))
    split = spread.mapInPandas(pieces, PIECE_SCHEMA)
    long = split.groupBy("id", "text_key").applyInPandas(join, "id string, copies long, ids array<int>")
    long = long.select("id", "ids", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    return short.unionByName(long).select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "ids")


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that an array of ids stands for; null for null."""

    @pandas_udf("binary")
    def joined(column: pd.Series) -> pd.Series:
        tokens = vocabulary(ranks)[1]
        return column.map(lambda x: None if x is None else b"".join(tokens[x]))

    return joined(ids)
