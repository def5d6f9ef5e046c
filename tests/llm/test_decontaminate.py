import random

from ticketlens.llm.decontaminate import Passages, contaminated, edits, find_passages


def test_whole_edited_and_absent_passages(spark, documents, prose):
    items = [prose(40, 50 + i) for i in range(6)] + ["", None, "short"]
    edited = list(items[1])
    for at in range(10, len(edited), 30):  # so that every window has edits
        edited[at] = "z"
    texts = [prose(50, 1) + " " + items[0].upper().replace(" ", "\n ") + "! " + prose(50, 2), prose(300, 3) + " " + "".join(edited), prose(400, 5), None, "", items[2][:110], "short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated(documents(texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (5, 2), (6, 8)}
    assert found[0, 0].edits == 0 and 0 < found[1, 1].edits < 5
    hit = found[0, 0]
    assert " ".join(texts[0][hit.start : hit.end].lower().split()) in items[0]
    assert contaminated(documents([]), benchmark).count() == 0
    assert contaminated(documents(texts), benchmark.limit(0)).count() == 0


def test_repeated_and_very_long_texts(prose):
    passages = Passages.of([7], [prose(40, 1)])
    assert len(list(find_passages((prose(40, 1) + " ") * 50 + "x" * 100_000, passages))) == 1


def test_any_window_within_the_budget_is_found(prose):
    passage = prose(40, 1)[:130]
    passages = Passages.of([7], [passage])
    letters = list(passages.texts[0])

    def copy(places):  # substitutions made up for the test
        return prose(60, 2) + " " + "".join("q" if i in places else chr(c) for i, c in enumerate(letters)) + " " + prose(60, 3)

    for places in ((14, 20, 26, 32, 38, 44), (6, 12, 18, 90, 96, 102, 128), (3, 40, 55, 70, 85, 101, 102)):
        assert min(sum(b <= i < b + 100 for i in places) for b in range(len(letters) - 99)) <= 5
        assert [found[3] <= 5 for found in find_passages(copy(places), passages)] == [True], places
    assert not list(find_passages(copy(range(5, 130, 15)), passages))


def test_alignment_counts_edits():
    import numpy as np

    codes = lambda s: np.array([ord(c) for c in s])
    assert edits(codes("kitten"), codes("xx sitting xx"), 3) == (2, 9)
    assert edits(codes("abc"), codes("zzzz"), 1)[0] == 2


def _fewest(needle, text):
    """Fewest edits that turn ``needle`` into any stretch of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, letter in enumerate(needle, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(costs[j - 1] + (letter != other), costs[j] + 1, new[-1] + 1))
        costs = new
    return min(costs)


def test_passages_of_any_length_match_brute_force(prose):
    rng = random.Random(9)
    words = lambda text: " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())
    items = [words(prose(80, 100 + n))[: 3 + n].strip() for n in (*range(2, 30), 38, 39, 45, 60, 79, 99, 110, 180, 297)]
    passages = Passages.of(list(range(len(items))), items)
    seen = set()
    for number, item in enumerate(items):
        for changes in range(8):
            copy = list(item)
            for at in rng.sample(range(len(copy)), min(changes, len(copy))):  # edits made up for the test
                copy[at] = rng.choice(("", "q", copy[at] + "z"))
            text = words(f"{prose(6, number)} {''.join(copy)} {prose(6, 50 + number)}")
            m = min(len(item), 100)
            if len(item) < 12:
                expected = f" {item} " in f" {text} "
            else:
                expected = any(_fewest(item[at : at + m], text) <= int(m * 0.05) for at in range(len(item) - m + 1))
            assert (number in [found[0] for found in find_passages(text, passages)]) == expected, (item, text)
            seen.add(expected)
    assert seen == {True, False}


def test_many_passages_with_one_opening(prose):
    import time

    for length in (60, 110):
        opening = prose(40, 1)[:length]
        passages = Passages.of(list(range(5000)), [f"{opening} {prose(20, n)}" for n in range(5000)])
        text = " ".join([prose(50, 8001), opening, prose(50, 8002)] * 3 + [opening, prose(20, 77)])
        started = time.process_time()
        found = {number for number, *_ in find_passages(text, passages)}
        assert time.process_time() - started < 5
        assert 77 in found and (len(found) == 5000) == (length > 100)


def test_large_ids_beside_a_null_one(spark, prose):
    docs = spark.createDataFrame([(i, prose(60)) for i in (2**60 + 1, None, 2**60 + 2)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(2**60 + 3, prose(60)), (None, prose(60))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert found == {(i, j) for i in (2**60 + 1, None, 2**60 + 2) for j in (2**60 + 3, None)}
