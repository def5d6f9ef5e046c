import pytest
from pyspark.sql import functions as F

from ticketlens.llm.url_templates import Rule, judged

# hosts and addresses made up for the tests
RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "shop.example.com/old")]


@pytest.fixture()
def urls(spark):
    def make(rows):
        return spark.createDataFrame([(i, *row, "x", "y") for i, row in enumerate(rows)], "page_id long, url string, spam boolean, host string, template string")

    return make


def test_parts_and_rules(urls):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net": ("notexample.net", "", None, None),
        "ftp://shop.example.com/older#/a?b": ("shop.example.com", "/older", "shop.example.com/old", "block"),
        "x\n://É.net?/a": ("É.net", "", None, None),
        "http://a.org//b://c": ("a.org", "//b://c", None, None),
        "no host": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    found = {r.page_id: r for r in judged(urls([(u, None) for u in cases]), RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == (verdict or found[i].verdict) and found[i].verdict in ("allow", "block")


def test_templates_learn_from_labels(urls):
    rows = []
    for host in ("a.test", "b.test", "c.test"):
        known = host != "c.test"  # a host without labels follows the others
        for i in range(60):
            rows += [(f"http://{host}/news/story-{chr(97 + i % 26)}{i}/{i}", False if known and i % 2 else None)]
            rows += [(f"http://{host}/offers/{i}/win", True if known and i % 2 else None)]
            rows += [(f"http://{host}/blog/{'xyz'[i % 3] * (i + 1)}", False if known and i % 2 else None)]
    found = judged(urls(rows), [], label_col="spam").select("*", F.split("path", "/")[1].alias("section"))
    assert {(r.section, r.verdict) for r in found.select("section", "verdict").distinct().collect()} == {("news", "allow"), ("offers", "block"), ("blog", "allow")}
    assert found.select("host", "template").distinct().count() < 20  # of 540 pages


def test_empty_table_and_no_labels(urls):
    assert judged(urls([]), RULES).count() == 0
    assert [r.verdict for r in judged(urls([("http://a.test/x", None)] * 3), []).collect()] == ["allow"] * 3
