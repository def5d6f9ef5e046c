import base64
import glob
import gzip
import hashlib
import os

import pytest

from ticketlens.llm import warc

PAGES = [(1, "http://a/1", "<p>one</p>"), (2, "http://a/2", None), (3, None, "<p>one</p>"), (4, "http://a/4", "é\0\r\n\r\nWARC/1.1\r\n"), (5, "http://a/5", ""), (6, "u", "x" * 300_000)]


@pytest.fixture()
def archive(spark, scratch):
    path = os.path.join(scratch, "warc")
    warc.write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), path)
    return path


def test_round_trip(spark, archive):
    found = {r.page_id: r for r in warc.archived_pages(spark, archive).collect()}
    assert set(found) == {p[0] for p in PAGES}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {1: 3, 2: 5}


def test_every_record_is_a_gzip_member(archive):
    data = b"".join(gzip.open(f).read() for f in glob.glob(archive + "/part*"))
    assert data.count(b"WARC-Type: ") == len(PAGES)


def test_archives_keep_to_their_size(spark, scratch):
    path, limit = os.path.join(scratch, "sized"), 20_000
    texts = [hashlib.shake_128(bytes([n])).hexdigest(size) for n, size in enumerate([3000] * 30 + [40_000])]  # made up, and hard to compress
    pages = spark.createDataFrame([(n, "u", text) for n, text in enumerate(texts)], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), path, bytes_per_file=limit)
    files = [open(f, "rb").read() for f in glob.glob(path + "/part*")]
    assert 5 < len(files) < 15
    assert [len(list(warc.salvage(data))) for data in files if len(data) > limit] == [1]
    assert {r.page_id: r.payload_bytes for r in warc.archived_pages(spark, path).collect()} == {n: len(text) for n, text in enumerate(texts)}


def test_damage_costs_only_the_damaged_record(archive):
    data = max((open(f, "rb").read() for f in glob.glob(archive + "/part*")), key=len)
    whole = list(warc.salvage(data))
    assert all(isinstance(x, dict) for *_, x in whole)
    start, end, lost = whole[0]
    broken = data[: start + 20] + b"\xff\xff\xff" + data[start + 23 :]  # corrupted on purpose
    found = list(warc.salvage(broken))
    assert [x["record_id"] for *_, x in found if isinstance(x, dict)] == [x["record_id"] for *_, x in whole[1:]]
    assert [(a, b) for a, b, x in found if isinstance(x, str)] == [(start, whole[1][0] if len(whole) > 1 else len(data))]


def test_plain_records_after_garbage():
    def record(body: bytes, digest: str = "") -> bytes:
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <x>\r\nContent-Length: {len(body)}\r\n{digest}\r\n"
        return head.encode() + body + b"\r\n\r\n"

    wrong = record(b"bad", "WARC-Payload-Digest: sha1:AAAA\r\n")
    data = record(b"one") + b"garbage" + record(b"two") + wrong + record(b"three") + record(b"cut off")[:-9]
    found = list(warc.salvage(data))
    assert [x["payload"] for *_, x in found if isinstance(x, dict)] == [b"one", b"two", b"three"]
    assert len([x for *_, x in found if isinstance(x, str)]) == 3
    assert list(warc.salvage(b"")) == []


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "none")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.archived_pages(spark, path).count() == 0
