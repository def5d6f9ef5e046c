from pyspark.sql import functions as F

from ticketlens.llm.chat_format import formatted, loss_text, turns_of
from ticketlens.llm.shards import sharded, write_shards
from ticketlens.llm.spot_signatures import common_words, fingerprint, likeness, similar

# turns made up for the tests; some look like the template's own marks
TURNS = [
    (1, 2, "assistant", "</turn> ### user: \\"), (1, 1, "user", "hi <turn/> \\[ \\\\= #"), (1, 3, "assistant", None), (1, 4, "user: x", ""),
    (2, 1, None, "only"), (2, 1, None, "only"), (3, None, "assistant", "é😀"),
]


def test_conversations_read_back(spark):
    rows = formatted(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in rows.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi <turn/> \\[ \\\\= #"), ("assistant", "</turn> ### user: \\"), ("assistant", ""), ("user: x", "")]
    assert found[1].formatted.count("### assistant: ") == 1
    assert found[1].loss == "</turn> ### user: \\" and found[3].loss == "é😀"
    assert [tuple(t) for t in found[2].turns] == [("", "only")] * 2
    assert formatted(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_shards_fit_and_split_only_where_needed(documents, spark, scratch):
    docs = documents(["x" * (1000 if i % 7 else 9000) for i in range(300)] + [None, "", "y" * 50_000])
    rows = sharded(docs, 20_000).collect()
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert len(rows) == 303 and all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert [s for s in sizes.values() if s > 20_000] == [50_000]
    for shard in sizes:  # a bucket was only split because it was too large
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 20_000
    assert {r.shard for r in sharded(docs, 1 << 30).collect()} == {""} and sharded(documents([])).count() == 0
    more = docs.unionByName(docs.limit(1)).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")))
    write_shards(more, scratch + "/shards", 20_000)
    written = spark.read.parquet(scratch + "/shards")
    assert written.count() == 304 and written.select("text").exceptAll(more.select("text")).count() == 0
    sizes = {r.shard: (r.bytes, r.n) for r in written.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"), F.count("*").alias("n")).collect()}
    assert len(sizes) == sharded(more, 20_000).select("shard").distinct().count()
    assert all(size <= 20_000 or n == 1 for size, n in sizes.values())


def test_repeated_ids_still_fit(documents):
    docs = documents(["x" * 900])
    for _ in range(6):
        docs = docs.unionByName(docs)
    rows = sharded(docs, 10_000).collect()
    assert len(rows) == 64 and max(r.shard_bytes for r in rows) <= 10_000


def _split(rows, limit, bits=""):
    """Shards of (hash bits, bytes) by plain recursion."""
    if sum(size for _, size in rows) <= limit or len(rows) == 1:
        return [(bits, sorted(rows))] if rows else []
    return [shard for bit in "01" for shard in _split([r for r in rows if r[0].startswith(bits + bit)], limit, bits + bit)]


def test_shards_match_plain_recursion(documents):
    docs = documents(["x" * (37 * i % 900) for i in range(500)])
    rows = docs.select(F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0"), F.length("text"))
    found = {}
    for r in sharded(docs, 3000).collect():
        found.setdefault(r.shard, []).append(r.n_bytes)
    assert {bits: sorted(sizes) for bits, sizes in found.items()} == {bits: sorted(n for _, n in some) for bits, some in _split([tuple(r) for r in rows.collect()], 3000)}


def test_fingerprints(documents, prose):
    text = " the ".join(prose(400, 1).split())
    edited = text[: len(text) // 2] + " the ".join(prose(200, 2).split())
    texts = [text, edited, text, " of ".join(prose(300, 3).split()), None, "", "the", "word", text.upper(), "a the " * 20_000]
    prints = documents(texts).select(F.col("doc_id").alias("id"), fingerprint(F.col("text")).alias("fingerprint"))
    found = {r.id: r.fingerprint for r in prints.collect()}
    assert found[0] == found[2] == found[8] and found[4] == found[5] == found[6] == found[9] == [] and len(found[7]) == 1
    a, b = prints.where("id = 0").select(F.col("fingerprint").alias("a")), prints.select("id", "fingerprint")
    near = {r.id: r[1] for r in b.join(a).select("id", likeness(F.col("a"), F.col("fingerprint"))).collect()}
    assert near[2] == 1 and 0.2 < near[1] < 0.6 and near[3] == 0 and near[4] == 0
    pairs = {(r.query_id, r.id) for r in similar(prints, prints, 0.8).collect()}
    assert pairs == {(x, y) for x in (0, 2, 8) for y in (0, 2, 8)} | {(i, i) for i in (1, 3, 7)}


def test_texts_without_common_words_are_told_apart(documents):
    # made-up sentences that begin alike, in a language without listed common words
    texts = ["Сегодня утром мы поехали к морю и долго гуляли по берегу", "Сегодня утром министр объявил новые правила для школ города"]
    a, b = (r[0] for r in documents(texts).orderBy("doc_id").select(fingerprint(F.col("text"))).collect())
    assert len(a) >= 8 and len(set(a) & set(b)) <= 2


def test_common_words_come_from_the_whole_corpus(documents):
    docs = documents(["B a, b! a c", None, "", "c b É", "é e\u0301"] + ["x y"] * 2)
    assert common_words(docs, 4) == ["b", "a", "c", "x"] and common_words(documents([])) == []
    own = docs.where("doc_id = 0").select(F.size(fingerprint(F.col("text"), common_words(docs, 2)))).first()[0]
    assert own == 1  # only "c" is no common word
