from itertools import combinations

import numpy as np

from ticketlens.llm.components import components
from ticketlens.llm.ngram_join import DEPTH, TREES, prefix_length, similar_documents


def _grams(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_and_classes_match_brute_force(documents, prose):
    base = prose(200, 1).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 200, 5)]  # many near copies of one text
    far = [" ".join(base[:60]) + " " + prose(140, 7)]
    texts = near + far + near[:3] + [near[0].upper() + "!", "one two", "One, two.", "solo", None, "", prose(50, 3), prose(50, 3)]
    rows = {r.doc_id: r for r in similar_documents(documents(texts)).collect()}
    assert len(rows) == len(texts)
    grams = [_grams(t) for t in texts]
    links = {i: 0 for i in range(len(texts))}
    group = {i: i for i in range(len(texts))}
    for a, b in combinations(range(len(texts)), 2):
        if grams[a] == grams[b] or len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {i: r.n_links for i, r in rows.items()} == links
    assert {i: r.class_id for i, r in rows.items()} == group


def test_empty_table_and_prefixes(documents):
    assert similar_documents(documents([]), ).count() == 0
    assert prefix_length(0.8) == 5 and prefix_length(0.5) < prefix_length(0.9)


def test_prefixes_shorten_until_similar_pairs_meet():
    rng = np.random.default_rng(3)

    def pairs(similarity):
        first = rng.integers(0, 1 << 32, (300, TREES * DEPTH), np.uint32)
        other = np.where(rng.random(first.shape) < similarity, first, rng.integers(0, 1 << 32, first.shape, np.uint32))
        return np.concatenate([first, other])

    def meeting(similarity, length):
        first, other = np.split(pairs(similarity).reshape(-1, TREES, DEPTH)[:, :, :length], 2)
        return (first == other).all(axis=2).any(axis=1).mean()

    length = prefix_length(0.8)  # whatever the data hold: mostly closer copies must not cost the others
    assert length == 5 and prefix_length(0.98) == DEPTH and prefix_length(0.88) == 7
    assert meeting(0.98, length) == meeting(0.88, length) == 1 and meeting(0.8, length) >= 0.99
    assert meeting(0.8, DEPTH) < 0.99 and meeting(0.2, length) < 0.05


def test_null_large_and_repeated_ids(spark, prose):
    text = prose(60, 1)
    rows = [(2**60 + 1, text), (None, text + " end"), (None, text + " end"), (2**60 + 2, "so " + text), (2**60 + 2, prose(60, 2)), (None, prose(60, 3))]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda row: tuple(-1 if value is None else value for value in row)
    near = 2**60 + 1
    assert sorted(map(key, found)) == sorted([(near, near, 3, 2), (-1, near, 3, 2), (-1, near, 3, 2), (2**60 + 2, near, 3, 2), (2**60 + 2, 2**60 + 2, 0, 0), (-1, -1, 0, 0)])


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 30)}
