"""Address filters against a plain Python version; all addresses are made up for the tests."""

from __future__ import annotations

import random

import pytest

from farebox.llm import url_filters
from farebox.llm.url_filters import Rule

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def parse(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def judge(url, listed):
    host, path = parse(url)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fitting:
        rule = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    return host, path, None, "block" if host + path and host + path in listed else "allow"


def check(spark, urls, listed):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id bigint, url string, host string, listed int")
    names = spark.createDataFrame([(u,) for u in listed], "url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge_urls(pages, RULES, names).collect()}
    addresses = {"".join(parse(u)) for u in listed}
    assert got == {i: judge(u, addresses) for i, u in enumerate(urls)}


ODD = [
    None, "", "no scheme", "://", "http://", "https://net", "https://net/", "https://a.NET/x", "https://internet/", "http://EXAMPLE.net/en/1", "http://a.example.net/en",
    "http://example.net?q=/en/", "http://x.example.com/de/1#://b.org/fr/", "http://x.org/fr/\nline", "http://É.org/fr/", "http://h.com/" + "a" * 50_000,
]


def test_odd_addresses_and_lists(spark):
    check(spark, ODD * 2, [])
    check(spark, ODD, [None, "", "none", "http://h.com/" + "a" * 50_000, "ftp://x.example.com/en"])
    check(spark, ODD, ODD)
    assert url_filters.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), RULES, spark.createDataFrame([], "url string")).count() == 0


@pytest.mark.parametrize("part_size", [4_000_000, 100])
def test_the_list_is_exact_over_all_addresses(spark, monkeypatch, part_size):
    monkeypatch.setattr(url_filters, "ADDRESSES_PER_PART", part_size)
    pick = random.Random(1)
    urls = [f"http://h{pick.randint(0, 40)}.com/{pick.randint(0, 2000)}{pick.choice(['', '?a', '#b'])}" for _ in range(4000)]
    check(spark, urls, pick.sample(urls, 300) + ["http://elsewhere.com/1"])


def test_later_filters_mend_the_mistakes_of_earlier_ones(spark):
    addresses = [spark.range(a, b).selectExpr("cast(id AS string) AS address") for a, b in ((0, 500), (500, 20_000))]
    filters = url_filters.build_cascade(*addresses)
    assert len(filters) > 1
    first = addresses[1].where(url_filters.is_listed(filters[:1])).count()
    assert 0 < first < 1000  # one filter alone errs
    assert addresses[1].where(url_filters.is_listed(filters)).count() == 0
    assert addresses[0].where(url_filters.is_listed(filters)).count() == 500


def test_no_row_leaves_the_jvm(spark):
    pages = spark.createDataFrame([(1, "http://a.com/1")], "page_id bigint, url string")
    plan = url_filters.judge_urls(pages, RULES, pages)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "Join" not in plan
