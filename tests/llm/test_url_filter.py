"""Hosts, rules and reputations on small rows."""

import pytest
from pyspark.sql import functions as F

from cerrado.llm.url_filter import host_reputation, judge_urls, least_wrong_limit, suffix_and_domain

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        (None, "", "", None),
        ("nothing", "", "", None),
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
        ("https://example.net/de/", "example.net", "/de/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://badexample.com/de/1", "badexample.com", "/de/1", None),
        ("http://x.org?a=://b/fr/", "x.org", "", None),
        ("http://net/a", "net", "/a", "net/"),
        ("a://b.org/fr/#", "b.org", "/fr/", "org/fr/"),
    ],
)
def test_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    none = spark.createDataFrame([], "host string, good boolean")
    row = judge_urls(pages, none, RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == dict((r, v) for v, r in RULES).get(rule, "allow")


def test_registered_domains(spark):
    expected = {
        "a.b.org": ("org", "b.org"), "x.shop.co.uk": ("co.uk", "shop.co.uk"), "shop.co.uk": ("co.uk", "shop.co.uk"), "co.uk": ("co.uk", "co.uk"),
        "www.b.org:8080": ("org", "b.org"), "me@b.org": ("org", "b.org"), "t.co": ("co", "t.co"), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *suffix_and_domain("host")).collect()} == expected


def test_other_columns_stay(spark):
    pages = spark.createDataFrame([("http://a.org/x", 1, 2, "old")], "url string, share int, spread int, verdict string")
    outcomes = spark.createDataFrame([("a.org", True)], "host string, good boolean")
    assert judge_urls(pages, outcomes).first().asDict() == {
        "url": "http://a.org/x", "share": 1, "spread": 2, "host": "a.org", "path": "/x", "rule": None, "verdict": "allow"
    }


def test_few_outcomes_lean_on_the_domain(spark):
    rows = [(f"h{i}.bad.com", (i + j) % 10 == 0) for i in range(400) for j in range(5)] + [(f"h{i}.good.com", (i + j) % 10 > 0) for i in range(400) for j in range(5)]
    rows += [("new.bad.com", True), ("new.good.com", False), ("steady.bad.com", True)] + [("steady.bad.com", True)] * 30 + [(None, True), ("x", None)]
    share = {r.host: r.share for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert share["new.bad.com"] < share["new.good.com"] and share["steady.bad.com"] > share["new.bad.com"] and "x" not in share
    pages = spark.createDataFrame([(f"http://{h}/",) for h in ("h1.bad.com", "h1.good.com", "new.good.com", "unseen.com")], "url string")
    verdicts = {r.host: r.verdict for r in judge_urls(pages, spark.createDataFrame(rows, "host string, good boolean").where(F.lit(True))).collect()}
    assert verdicts == {"h1.bad.com": "block", "h1.good.com": "allow", "new.good.com": "allow", "unseen.com": "allow"}


def test_limit_errs_least_on_held_out_pages(spark):
    def outcomes(bad_share):
        rows = [(f"h{i}.{kind}.com", j % 10 >= bad, j % 4 == 0) for kind, bad in (("bad", bad_share), ("good", 1)) for i in range(20) for j in range(100)]
        return spark.createDataFrame(rows, "host string, good boolean, held_out boolean")

    assert 0.2 < least_wrong_limit(outcomes(8)) < 0.9
    # Hosts with mostly good pages are not worth blocking.
    assert least_wrong_limit(outcomes(2)) == 0
