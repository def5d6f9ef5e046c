"""Runnable jobs over the text tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import byte_bpe, decontaminate, importance, ngram_join, secret_scan, shards, toxicity, url_templates, warc
from ticketlens.llm import personal_data as pii
from ticketlens.llm.text_spans import count, listed
from ticketlens.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

#: Which sites' pages may be used; a longer rule overrides a shorter one.
SITE_RULES = [
    url_templates.Rule("block", "net/"),
    url_templates.Rule("allow", "example.net/en/"),
    url_templates.Rule("block", "example.com/de/"),
    url_templates.Rule("allow", "org/fr/"),
]


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed web archives, storing equal payloads once, and list what the archives hold."""
    path = new_work_dir(spark, "warc")
    warc.write_warc(table(spark, folder, "pages"), path)
    return warc.archived_pages(spark, path)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks ids of the other fifth."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the class of near-duplicates it belongs to and how many documents are linked to it."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and where it stands in the text."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the main kinds, a digest of their places, and the places of all kinds."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(F.col("found"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their places, and the places of all kinds."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(F.col("found"), kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none larger than the limit."""
    return shards.sharded(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by how much its words look like the benchmark's, and the rank of the tenth that is drawn."""
    return importance.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its site or else by what they say about similar paths."""
    return url_templates.judged(table(spark, folder, "pages"), SITE_RULES)
