import os
import zlib

from pyspark.sql import functions as F

from ticketlens.llm import toxicity
from ticketlens.llm.jobs import toxicity_scores


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) / len(toxic) > 0.8
    assert sum(r.predicted for r in rows if r.toxic == 0) / (len(rows) - len(toxic)) < 0.01


def test_misspelt_words_share_ngrams(prose):
    # insults made up for the test
    texts = [prose(60, i) + (" you dreadfulfool " * 3 if i % 2 else "") for i in range(80)]
    model = toxicity.train(texts, [i % 2 for i in range(80)])
    assert model.score("you dreadfulfoool, dreadfullfool and dreadfulfol") > 0.5 > model.score(prose(60, 99))


def test_odd_texts_and_labels(spark, documents):
    docs = documents([None, "", "a", "?!", "word " * 50_000])
    labels = spark.createDataFrame([(0, None), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = [r[0] for r in docs.select(model.column(F.col("text"))).collect()]
    assert len(scores) == 5 and all(0 <= s < 0.5 for s in scores)
    assert toxicity.train([], []).score("x") < 0.5
