from pyspark.sql import functions as F

from ticketlens.llm import byte_bpe


def test_ids_and_bytes_of_odd_and_long_texts(documents, prose):
    ranks = byte_bpe.read_ranks()
    encoder = byte_bpe.vocabulary(ranks)[0]
    texts = [None, "", "it's", "<|endoftext|>", "né 😀  \n\n x", prose(9000), "a" * 40_000, " " * 40_000 + "x", "we'll  \n " * 6000, prose(9000)]
    encoded = byte_bpe.encode(documents(texts), ranks).withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == encoder.encode_ordinary(text or "")
        assert rows[i].bytes == (text or "").encode()


def test_repeated_rows_stay(documents, prose):
    long = prose(6000)
    docs = documents(["ab", long])
    encoded = byte_bpe.encode(docs.unionByName(docs), byte_bpe.read_ranks())
    assert sorted(r.doc_id for r in encoded.collect()) == [0, 0, 1, 1]
    assert byte_bpe.encode(docs.limit(0), byte_bpe.read_ranks()).count() == 0


def test_chunks_meet_at_any_size(prose):
    ranks = byte_bpe.read_ranks()
    text = prose(300) + "x" * 900 + " it's  we'll\n\n" * 40
    whole = byte_bpe.vocabulary(ranks)[0].encode_ordinary(text)
    for size in (150, 1000):
        cuts = list(byte_bpe.chunks(text, size))
        assert "".join(chunk[: (cuts[i + 1][0] if i + 1 < len(cuts) else len(text)) - at] for i, (at, chunk) in enumerate(cuts)) == text
        parts = []
        for at, chunk in cuts:
            pieces, ids = byte_bpe.split_chunk(chunk, ranks)
            starts, before = byte_bpe.starts(pieces, ids, at)
            settled = starts <= at + len(chunk) - byte_bpe.LOOK_AHEAD
            parts.append((byte_bpe.flat(ids), dict(zip(starts, before)), {s: b for s, b, ok in zip(starts, before, settled) if ok and s >= at + size}))
        assert byte_bpe.stitch(parts).tolist() == whole


def test_every_character_is_encoded_as_the_library_does(documents):
    ranks = byte_bpe.read_ranks()
    encode = byte_bpe.vocabulary(ranks)[0].encode_ordinary
    codes = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(codes), 5000):
        text = "".join(f"{chr(c)}a {chr(c)}1" for c in codes[at : at + 5000])
        assert byte_bpe.flat(byte_bpe.split_chunk(text, ranks)[1]).tolist() == encode(text)


def test_large_ids_beside_a_null_one(spark, prose):
    ids = [2**60 + 1, None, 2**60 + 2]
    docs = spark.createDataFrame([(i, text) for i in ids for text in ("ab", prose(6000))], "doc_id long, text string")
    found = byte_bpe.encode(docs, byte_bpe.read_ranks())
    assert sorted(r.doc_id or 0 for r in found.collect()) == sorted(i or 0 for i in ids * 2)
