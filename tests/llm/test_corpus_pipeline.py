import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, without_near_duplicates
from ticketlens.llm import ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row long, text_key string"
BIG = 2**60 + 1


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), "as it was", 7, None) for i, text in rows], SCHEMA)


@pytest.fixture()
def folder(spark, scratch, prose):
    """Made-up tables: three bad words tell toxic texts, and one benchmark item."""
    bad = ["grobnik", "snarlox", "vexatrul"]
    texts = {i: prose(30, i) + (f" {bad[i % 3]} you {bad[(i + 1) % 3]}" * 3 if i % 2 else "") for i in range(200)}
    documents = [*texts.items(), (BIG, prose(60, 900)), (None, prose(60, 901)), (None, None), (None, prose(50, 902) + " " + prose(40, 999)), (BIG, prose(40, 999)), (BIG, prose(60, 900))]
    documents += [(3000, "mail me: jo@example.org " + prose(40, 903)), (3001, prose(40, 904) + " grobnik you snarlox" * 4)]
    _docs(spark, documents).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, prose(40, 999)), (None, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_one_row_of_each_class_stays(spark, prose):
    a, b, c, d = (prose(60, i) for i in range(4))
    near = a + " end"
    rows = [(4, a), (3, near), (None, a), (None, b), (7, c), (7, c), (7, c), (None, d), (None, d), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, near), (None, b), (7, c), (None, d), (8, None)], key=str)


def test_contaminated_rows_go_and_others_with_their_id_stay(spark, folder, prose):
    docs = _docs(spark, [(None, prose(40, 999)), (None, prose(60, 1)), (BIG, "so " + prose(40, 999)), (BIG, prose(60, 2)), (BIG, prose(60, 2)), (BIG + 1, None)])
    kept = dict(STAGES)["benchmark decontamination"](spark, docs, folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, _docs(spark, [(None, prose(60, 1)), (BIG, prose(60, 2)), (BIG, prose(60, 2)), (BIG + 1, None)]).collect()), key=str)


def test_masking_leaves_other_columns_alone(spark, folder):
    docs = _docs(spark, [(1, "write to jo@example.org"), (None, None), (None, ""), (1, "nothing")])
    kept = dict(STAGES)["personal data"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.found for r in kept.collect()} == {"as it was"}
    assert sorted((str(r.text), r.n_chars) for r in kept.collect()) == [("", 0), ("None", None), ("nothing", 7), ("write to <EMAIL>", 16)]


def test_toxic_texts_go(spark, folder, prose):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    more = _docs(spark, [(None, prose(30, 905)), (None, prose(30, 906) + " grobnik you vexatrul" * 4)])  # without a label
    kept = {r.text for r in dict(STAGES)["toxicity"](spark, docs.unionByName(more), folder).collect()}
    assert prose(30, 905) in kept and None in kept and not any("grobnik" in text for text in kept if text)


def test_the_whole_run(spark, folder, prose):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in found]
    assert ids.count(BIG) == 1 and ids.count(None) == 2 and 3000 in ids and 3001 not in ids
    assert {i for i in ids if i is not None and i < 200} == set(range(0, 200, 2))
    assert all(r.n_tokens == len(r.ids) for r in found)


@pytest.mark.parametrize("stage", [name for name, _ in STAGES])
def test_stages_on_an_empty_table(spark, folder, stage):
    docs = _docs(spark, [])
    kept = dict(STAGES)[stage](spark, docs, folder)
    assert kept.count() == 0
    assert stage == STAGES[-1][0] or kept.columns == docs.columns
    assert kept.where(F.col("doc_id") == 1).count() == 0


def test_near_duplicates_are_matched_by_the_threshold_alone(spark, prose, monkeypatch):
    asked, length = [], ngram_join.prefix_length
    monkeypatch.setattr(ngram_join, "prefix_length", lambda *given: asked.append(given) or length(*given))
    near = [(i, prose(60, 1) + f" end{i}") for i in range(5)]
    assert without_near_duplicates(spark, _docs(spark, near), "").count() == 1
    assert asked == [(0.8,)]
