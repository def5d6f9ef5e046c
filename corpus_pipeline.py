"""From raw documents to token ids: drop toxic texts, near-duplicates and benchmark copies, mask personal data, encode.

Every stage works on what the one before it kept. Its result is written as
Parquet to the shared checkpoint folder and read again, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import byte_bpe, decontaminate, ngram_join, toxicity
from ticketlens.llm.jobs import table
from ticketlens.llm.personal_data import masked, personal_data
from ticketlens.llm.tables import stored, unused


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return docs.where(model.column(F.col("text")) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near-duplicates, one row: that with the least id, null ids last.

    Ids may be null or repeated, so every row gets a key of its own, which is
    written down since it would change if the rows were read in another order.
    """
    key = unused(docs, "row")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline_rows")
    classes = ngram_join.similar_documents(keyed, id_col=key).select(key, "class_id")
    ids = keyed.select(key, F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", key)
    kept = ids.join(classes, key).groupBy("class_id").agg(F.min_by(key, order).alias(key))
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark passage was found."""
    return decontaminate.without_passages(docs, table(spark, folder, "benchmark"))


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind and the length brought up to date."""
    found = unused(docs, "found")
    texts = docs.withColumn(found, personal_data(F.col("text"))).withColumn("text", masked(F.col("text"), F.col(found)))
    return texts.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (``doc_id``, ``n_tokens``, ``ids``)."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_masked_personal_data),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
