import random
from collections import defaultdict
from hashlib import sha256

import pytest

from ticketlens.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, id string, path string, shard int"


def tree(talks):
    """The same nodes from plain dictionaries."""
    members, children = defaultdict(list), defaultdict(list)
    for own, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(own)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            children[node[:-1]].append(node)
    ends = lambda node: ",".join(str(i) for i in sorted(members[node]) if len(talks[i]) == len(node))
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node], sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    )


def rows(talks):
    return [(own, turn, role, text, "x", "y", 3) for own, turns in talks.items() for turn, (role, text) in enumerate(turns)]


def found(*args, **options):
    return sorted(tuple(-1 if value is None else value for value in row) for row in prefix_tree(*args, **options).collect())


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_nodes_match_brute_force(spark, shard_bytes):
    rng = random.Random(6)  # turns made up for the test
    talks = {i: [(rng.choice(("user", "assistant")), rng.choice(("hi", "é😀", ""))) for _ in range(rng.randrange(7))] for i in range(150)}
    talks |= {i: [("user", "hot")] * 3 for i in range(200, 500)}  # copies of one conversation over several shards
    talks |= {i: [("user", "hot")] * 3 + [("assistant", str(i % 4))] for i in range(500, 520)}
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    assert found(spark.createDataFrame(rows(talks), SCHEMA).repartition(5), ids, shard_bytes=shard_bytes) == tree(talks)


def test_nulls_repeats_and_order(spark):
    odd = [(1, None, None, None), (1, 2, "b", "second"), (1, 1, "a", "first"), (2**60 + 1, 5, "", ""), (2**60 + 1, 6, "a", "first"), (None, 1, "a", "lost"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    talks = {1: [("", ""), ("a", "first"), ("b", "second")], 2**60 + 1: [("", ""), ("a", "first")], 3: [("a", "x")] * 2}
    assert found(spark.createDataFrame([(*row, "x", "y", 1) for row in odd], SCHEMA)) == tree(talks)
    assert found(spark.createDataFrame([], SCHEMA)) == []
