"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash of each row's id and text.
All rows start in one bucket; only a bucket whose rows exceed the byte limit is
split, on one more bit, until every bucket fits. Rows that repeat an id and its
text get a number each, which is hashed too, so that they split like any
others. Apart from these, the result depends on the rows alone, not on their order or
partitioning, and a later row moves only the rows of the bucket it overfills.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored, unused

LIMIT = 64 << 20
BITS = 64
STEP = 8  # bits looked at in one round


def _split(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """``rows`` with their ``shard`` longer by up to ``STEP`` bits, its size, and whether it must be split further."""
    rows = rows.withColumn("next", F.substr("bits", F.lit(depth + 1), F.lit(STEP)))
    sizes = lambda df, *by: df.groupBy(*by).agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    fine = sizes(rows.withColumn("n", F.lit(1)), "shard", "next")
    levels = fine.withColumn("taken", F.explode(F.sequence(F.lit(0), F.lit(STEP)))).withColumn("bucket", F.substr("next", F.lit(1), F.col("taken")))
    fits = (F.col("bytes") <= limit) | (F.col("n") == 1)  # one text, however large, can't be split
    buckets = sizes(levels, "shard", "taken", "bucket").select("shard", "taken", "bucket", fits.alias("fits"), F.col("bytes").alias("shard_bytes"))
    chosen = levels.select("shard", "next", "taken", "bucket").join(buckets, ["shard", "taken", "bucket"])
    chosen = chosen.where(F.col("fits") | (F.col("taken") == STEP)).groupBy("shard", "next").agg(F.min(F.struct("taken", "bucket", "fits", "shard_bytes")).alias("c"))
    placed = rows.drop("shard_bytes", "open").join(chosen, ["shard", "next"])
    return placed.select("key", "bytes", "bits", F.concat("shard", "c.bucket").alias("shard"), "c.shard_bytes", (~F.col("c.fits")).alias("open"))


def _bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _placed(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Columns ``key``, ``bytes``, ``shard`` and ``shard_bytes`` of rows with ``bytes``, a ``hash`` and a unique, stored ``key``."""
    rows = rows.select(F.col(key).alias("key"), "bytes", "hash")
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    # The numbers of other rows stay out of their hashes, so these are the same in every run.
    rows = rows.join(repeated.withColumn("copy", F.lit(True)), "hash", "left")
    bits = F.lpad(F.bin(F.when(F.col("copy"), F.xxhash64("hash", "key")).otherwise(F.col("hash"))), BITS, "0")
    rows, done = rows.select("key", "bytes", bits.alias("bits"), F.lit("").alias("shard")), []
    for depth in range(0, BITS, STEP):
        placed = stored(_split(rows, depth, limit), "shards")
        done.append(placed.where("not open"))
        rows = placed.where("open")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, done).select("key", "bytes", "shard", "shard_bytes")


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, written down since it would change if the rows were read in another order; and its column."""
    key = unused(docs, "row_number")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key


def sharded(docs: DataFrame, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``n_bytes``, ``shard`` (bits of the directory) and ``shard_bytes``, one row per row of ``docs``.

    Sizes are those of the UTF-8 text; a null text has none. If all rows fit
    together, ``shard`` is empty. No shard is larger than ``limit``, unless it holds a single text.
    """
    slim = docs.select(F.col(id_col).alias("id"), _bytes(text_col).alias("bytes"), F.xxhash64(id_col, text_col).alias("hash"))
    rows, key = _numbered(slim)
    return rows.select(key, "id").join(_placed(rows, key, limit).withColumnRenamed("key", key), key).select(F.col("id").alias(id_col), F.col("bytes").alias("n_bytes"), "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all rows of ``docs`` as Parquet to the new folder ``path``, one subfolder per shard.

    The folders' value ``shard`` starts with a letter, since Spark reads other values as numbers, for which 010 and 10 are the same.
    """
    rows, key = _numbered(docs)
    slim = rows.select(key, _bytes(text_col).alias("bytes"), F.xxhash64(id_col, text_col).alias("hash"))
    shards = _placed(slim, key, limit).select(F.col("key").alias(key), F.concat(F.lit("s"), "shard").alias("shard"))
    rows.drop("shard").join(shards, key).drop(key).repartition("shard").write.partitionBy("shard").parquet(path)
