"""Verdicts against trying every rule."""

from __future__ import annotations

import random

from cabflow.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("Net", "/es/", "block"),
         ("net", "/es/", "block"), ("net", "/es/", "allow"), ("a.net", "/", "block"), (None, "/", "block"), ("org", None, "block")]


def plain(url):
    """Host, path, rule and verdict by looking at every rule."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None, "allow"
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule_host, rule_path, verdict in RULES:
        if rule_host and rule_path:
            name = rule_host.lower()
            if (host == name or host.endswith("." + name)) and path.startswith(rule_path):
                fits.append((-len(name + rule_path), -len(name), verdict, name + rule_path))
    best = min(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_verdicts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLES_PER_RANGE", 4)
    rng = random.Random(5)
    urls = [f"http{'s' * rng.randrange(2)}://{rng.choice(['', 'www.', 'm.', 'WWW.'])}{rng.choice(['example.com', 'a.net', 'b.net', 'x.org', 'com', 'ba.net'])}"
            f"{rng.choice(['', '/', '/en/', '/en', '/es/1?a=/en/', '#/es/', '?/'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "a://b://c/d", "http://example.com:80/en/", *["http://www.example.com/en/same"] * 300]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filter.judge(pages, rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in found.collect()) == sorted(
        ((i, *plain(u)) for i, u in enumerate(urls)), key=lambda r: r[0])


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge(pages, url_filter.crawl_rules(spark)).count() == 0
    one = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_filter.judge(one, url_filter.crawl_rules(spark).limit(0)).first()["verdict"] == "allow"
