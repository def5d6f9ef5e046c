"""Null ids, repeated rows and clashing column names don't stop any operator."""

import pytest
from pyspark.sql import functions as F

from ticketlens.llm import byte_bpe, decontaminate, ngram_join, personal_data, secret_scan, shards, toxicity, warc


@pytest.fixture()
def odd(spark, prose):
    rows = [(None, prose(40, 1)), (None, None), (1, prose(40, 1)), (1, prose(40, 1)), (2, None), (3, "")]
    columns = "doc_id long, text string, id string, value string, kind string, part int, size int, bytes int, start int"
    return spark.createDataFrame([(i, text, None, "x", None, 1, None, 2, None) for i, text in rows], columns)


def test_every_operator_returns_its_rows(spark, odd, prose):
    ranks = byte_bpe.read_ranks()
    benchmark = spark.createDataFrame([(None, prose(40, 1)), (5, None)], "item_id long, text string")
    assert byte_bpe.encode(odd, ranks).count() == 6
    assert {r.n_links for r in ngram_join.similar_documents(odd).collect()} == {2}
    assert decontaminate.contaminated(odd, benchmark).count() == 3
    assert personal_data.find_personal_data(odd).count() == secret_scan.find_secrets(odd).count() == 6
    assert shards.sharded(odd).count() == 6
    model = toxicity.fit(odd, spark.createDataFrame([(None, 1), (1, None), (2, 0)], "doc_id long, toxic int"))
    assert odd.where(model.column(F.col("text")) < 0.5).count() == 6


def test_archives_of_odd_pages(spark, odd, scratch):
    pages = odd.withColumn("url", F.lit(None).cast("string"))
    warc.write_warc(pages, scratch + "/warc", id_col="doc_id", text_col="text")
    found = warc.archived_pages(spark, scratch + "/warc")
    assert found.count() == 6 and found.where("page_id is null").count() == 2
