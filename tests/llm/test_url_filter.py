"""Cascade lookups against a direct reading of the rules, on made-up urls."""

import random
import re

from contrail.llm import url_filter

URLS = [None, "", "no scheme", "http://example.net", "https://EXAMPLE.net/EN/", "https://a.example.net/en/x?y#z", "http://net/en", "x://fr.org/fr/",
        "http://a.org/fr/1", "http://a.org/frx", "http://www.example.com/de/", "http://notexample.com/de/", "http:///en/", "http://x.net?q=/en/"]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        found = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1])
        host, path = found[1].lower(), found[2]
    fit = [r for r in rules if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
    best = max(fit, key=len, default=None)
    return host, path, best, "block" if best and rules[best] else "allow"


def check(spark, urls, blocked, allowed):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = {**dict.fromkeys(blocked, True), **dict.fromkeys(allowed, False)}
    rows = url_filter.judge_urls(pages, blocked, allowed).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in rows} == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_odd_urls(spark):
    check(spark, URLS + URLS, url_filter.BLOCKED, url_filter.ALLOWED)
    check(spark, [], url_filter.BLOCKED, url_filter.ALLOWED)


def test_long_lists_have_no_false_positives(spark):
    rng = random.Random(2)
    hosts = [f"h{rng.randrange(10**6)}.example" for _ in range(4000)]
    check(spark, [f"http://www.{h}/p" for h in hosts], tuple(sorted({h + "/" for h in hosts[:1500]})), ("h.example/",))
