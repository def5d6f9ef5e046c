"""The tree of all conversations' beginnings: which ones share their first turns, and how much text that saves.

A conversation's path is one fixed-size digest per turn, so a node of the tree
is a prefix of paths, and paths in order have each node's conversations side by
side. They are sorted over range partitions, called shards. Only prefixes
that reach across the border between two shards have conversations in several
shards. These few form the skeleton, which every task gets. All other nodes
are finished inside their shard in one pass, while the skeleton's nodes add up
what each shard contributes.

Copies of one conversation are told apart by their ids when sorted, so a group of any size
spreads over as many shards as it fills.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored

TURN = 24  # bytes of a turn in a path: 16 of its digest, 8 for the length of its text
SHARD_BYTES = 16 << 20  # paths in a shard
ENDS = 10_000  # ids of one skeleton node's ends in a row
NO_IDS = hashlib.sha256().hexdigest()
COLUMNS = "depth int, n_conversations long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"


def turns_of(path: bytes) -> list[bytes]:
    return [path[at : at + TURN] for at in range(0, len(path), TURN)]


def text_size(turn: bytes) -> int:
    return int.from_bytes(turn[16:], "big")


def paths(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` and ``path``: every conversation's turns in order, null turn numbers first."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text))
    code = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    rows = turns.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"), code.alias("code")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).alias("id")).distinct(), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))  # leaves out the nulls of conversations without turns
    return rows.where("id is not null").groupBy("id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["code"]), "")).alias("path"))


@dataclass
class Skeleton:
    """A tree of turns; node 0 is the root, and a node's number is larger than its parent's."""

    children: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    size: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def of(cls, borders: list[tuple[bytes, bytes]]) -> Skeleton:
        """All prefixes that the last path before a border shares with the first one after it, given each shard's first and last path."""
        tree = cls()
        for (_, last), (first, _) in pairwise(borders):
            node = 0
            for turn, other in zip(turns_of(last), turns_of(first)):
                if turn != other:
                    break
                node = tree.add(node, turn)
        return tree

    def add(self, node: int, turn: bytes) -> int:
        child = self.children[node].setdefault(turn, len(self.parent))
        if child == len(self.parent):
            self.children.append({})
            self.parent.append(node)
            self.depth.append(self.depth[node] + 1)
            self.size.append(text_size(turn))
        return child


class Node:
    """A node whose conversations are being read; its finished children wait for its least id."""

    def __init__(self, turn: bytes, depth: int):
        self.turn, self.depth = turn, depth
        self.least, self.conversations, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.waiting: list[tuple] = []
        self.ends = None

    def end(self, own: object) -> None:
        """A conversation that ends here; they come by ascending id."""
        self.conversations += 1
        if self.ends is None:
            self.least, self.ends = own, hashlib.sha256(str(own).encode())
        else:
            self.ends.update(f",{own}".encode())

    def add(self, child: tuple) -> None:
        least, _, conversations, _, leaves, saved, _ = child
        self.least = least if self.least is None else min(self.least, least)
        self.conversations += conversations
        self.children += 1
        self.leaves += leaves
        self.saved += saved

    def finished(self) -> tuple:
        """Least id, depth, conversations, children, leaves, bytes saved and digest of the ends."""
        saved = self.saved + (self.conversations - 1) * text_size(self.turn)
        ends = self.ends.hexdigest() if self.ends else NO_IDS
        return self.least, self.depth, self.conversations, self.children, self.leaves or 1, saved, ends


class Shard:
    """One pass over a shard's paths in order; ``rows`` are those of the table that ``local_nodes`` returns."""

    def __init__(self, number: int, skeleton: Skeleton):
        self.number, self.skeleton, self.rows = number, skeleton, []
        self.top, self.open = 0, []
        self.parts: dict[int, Node] = {}
        self.ends: list = []
        self.batch = 0

    def read(self, path: bytes, own: object) -> None:
        top, turns, depth = 0, turns_of(path), 0
        while depth < len(turns) and turns[depth] in self.skeleton.children[top]:
            top, depth = self.skeleton.children[top][turns[depth]], depth + 1
        if top != self.top:
            self.close(0)
            self.flush_ends()
            self.top = top
        same = 0
        while same < len(self.open) and depth + same < len(turns) and self.open[same].turn == turns[depth + same]:
            same += 1
        self.close(same)
        for at in range(depth + same, len(turns)):
            self.open.append(Node(turns[at], at + 1))
        if self.open:
            self.open[-1].end(own)
        else:
            self.ends.append(own)
            if len(self.ends) == ENDS:
                self.flush_ends()

    def close(self, keep: int) -> None:
        """Finish all open nodes but the first ``keep``."""
        while len(self.open) > keep:
            node = self.open.pop()
            row = node.finished()
            self.rows += [(None, None, row[0], *child, None, None) for child in node.waiting]
            if self.open:
                self.open[-1].add(row)
                self.open[-1].waiting.append(row)
            else:  # the parent's least id is only known once all shards have added to it
                self.parts.setdefault(self.top, Node(b"", 0)).add(row)
                self.rows.append((None, self.top, None, *row, None, None))

    def flush_ends(self) -> None:
        """Hand over ids of conversations that end at the current skeleton node."""
        if self.ends:
            self.batch += 1
            self.rows.append((self.top, None, None, self.ends[0], None, len(self.ends), 0, 0, 0, None, [self.number, self.batch], ",".join(map(str, self.ends))))
            self.ends = []

    def finish(self) -> None:
        self.close(0)
        self.flush_ends()
        for top, part in self.parts.items():
            self.rows.append((top, None, None, part.least, None, part.conversations, part.children, part.leaves, part.saved, None, None, None))


def local_nodes(ranged: DataFrame, skeleton: Skeleton, shards: int) -> DataFrame:
    """Three kinds of rows, told apart by their nulls.

    Finished nodes have no ``skeleton``; their parent is ``parent_id`` or the skeleton node ``top``. Rows with a
    ``skeleton`` node hold what one shard adds to it, those with ``ends`` some of the conversations that end there.
    """
    kind = ranged.schema["id"].dataType.simpleString()
    names = ["skeleton", "top", "parent_id", "id", *(c.split()[0] for c in COLUMNS.split(", ")), "at", "ends"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, id_type = None, None
        types = lambda: [pa.int32(), pa.int32(), id_type, id_type, pa.int32(), *[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.string()]
        out = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types())], names)
        for batch in batches:
            id_type = batch.schema.field("id").type
            for number, path, own in zip(*(batch[c].to_pylist() for c in ("shard", "path", "id"))):
                if shard is None or shard.number != number:
                    if shard:
                        shard.finish()
                        yield out(shard.rows)
                    shard = Shard(number, skeleton)
                shard.read(path, own)
                if len(shard.rows) >= 10_000:
                    yield out(shard.rows)
                    shard.rows = []
        if shard:
            shard.finish()
            yield out(shard.rows)

    rows = ranged.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "path", "id").select("shard", "path", "id")
    return rows.mapInArrow(build, f"skeleton int, top int, parent_id {kind}, id {kind}, {COLUMNS}, at array<long>, ends string")


def _end_digests(nodes: DataFrame) -> DataFrame:
    """Digest of the ids that end at each skeleton node, read as a stream: a digest needs them in order, however many they are."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for number, ends in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
                if number != node:
                    done += [(node, sha.hexdigest())] if sha else []
                    node, sha = number, hashlib.sha256(ends.encode())
                else:
                    sha.update(b"," + ends.encode())
        done += [(node, sha.hexdigest())] if sha else []
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int32()), pa.array([d for _, d in done], pa.string())], ["skeleton", "ends_sha256"])

    rows = nodes.where("ends is not null").select("skeleton", "at", "ends")
    return rows.repartition("skeleton").sortWithinPartitions("skeleton", "at").mapInArrow(digest, "skeleton int, ends_sha256 string")


def _skeleton_rows(nodes: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Number, parent's id, id and ``COLUMNS`` of each skeleton node, adding children to their parents from the bottom up."""
    added = nodes.where("skeleton is not null").groupBy("skeleton").agg(
        F.min("id").alias("id"), *(F.sum(c).alias(c) for c in ("n_conversations", "n_children", "n_leaves", "saved_bytes"))
    )
    ends = {r["skeleton"]: r["ends_sha256"] for r in _end_digests(nodes).collect()}
    own = {r["skeleton"]: list(r)[1:] for r in added.collect()}
    for node in range(len(skeleton.parent) - 1, -1, -1):
        if node not in own:  # only the root of an empty table
            continue
        row = own[node]
        row[3] = row[3] or 1
        row[4] += (row[1] - 1) * skeleton.size[node]
        if node:
            above = own.setdefault(skeleton.parent[node], [row[0], 0, 0, 0, 0])
            above[0] = min(above[0], row[0])
            above[1:] = above[1] + row[1], above[2] + 1, above[3] + row[3], above[4] + row[4]
    return [(node, own[skeleton.parent[node]][0] if node else None, row[0], skeleton.depth[node], *row[1:], ends.get(node, NO_IDS)) for node, row in own.items()]


def prefix_tree(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row per node: a sequence of first turns (role and text) that at least one conversation starts with.

    ``id`` is the least of its conversations and together with ``depth`` names
    the node; ``parent_id`` is that of the node one turn shorter, null for the
    root. ``n_leaves`` and ``saved_bytes`` cover the node's whole subtree: its
    ends without children, and the text that needn't be stored or computed
    again because conversations share it. ``ends_sha256`` is a digest of the
    ids, ascending and joined by commas, of the conversations with no further turn.

    Null roles and texts count as empty ones, turns without a conversation's id
    are left out, and repeated turns count as often as they occur.
    ``ids`` may name conversations that have no turns. An empty table has no nodes.
    A task holds one conversation's path (24 bytes a turn) at a time; the skeleton takes, for every
    ``shard_bytes`` of paths, no more than the turns that two neighbours in order share.
    """
    found = stored(paths(turns, ids, id_col, turn_col, role_col, text_col), "conversation_paths")
    size = found.agg(F.sum(F.length("path") + TURN)).first()[0] or 0
    # written down, since rows would move if the ranges were drawn again
    ranged = stored(found.repartitionByRange(1 + size // shard_bytes, "path", "id").withColumn("shard", F.spark_partition_id()), "conversation_shards")
    borders = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    skeleton = Skeleton.of([(bytes(r["first"]), bytes(r["last"])) for r in borders])
    nodes = stored(local_nodes(ranged, skeleton, 1 + max((r["shard"] for r in borders), default=0)), "conversation_nodes")
    kind = ranged.schema["id"].dataType.simpleString()
    shared = turns.sparkSession.createDataFrame(_skeleton_rows(nodes, skeleton), f"top int, parent_id {kind}, id {kind}, {COLUMNS}")
    tops = F.broadcast(shared.select("top", F.col("id").alias("top_id")))  # one row per skeleton node
    local = nodes.where("skeleton is null").join(tops, "top", "left").withColumn("parent_id", F.coalesce("parent_id", "top_id"))
    out = ["id", "depth", "parent_id", *(c.split()[0] for c in COLUMNS.split(", ")[1:])]
    return local.select(out).unionByName(shared.select(out)).withColumnRenamed("id", id_col)
