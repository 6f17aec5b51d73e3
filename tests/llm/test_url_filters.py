import os

import numpy as np

from tests.conftest import data_root
from tickcast.llm import url_filters

# Made-up addresses.
URLS = [
    "https://www.example.com/en/1?x=/fr/",
    "http://Shop.EXAMPLE.com/en/",
    "http://example.com/e",
    "http://example.com",
    "http://notexample.com/en/",
    "http://a.b.net/fr/x#y",
    "http://net/es/",
    "http://b.net/de/",
    "http://b.net?/es/",
    "ftp://x.org/é\n/es/",
    "no address",
    "://",
    "",
    None,
    "http://.com/x",
    "http://b.net:80/es/",
]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in url_filters.LANGUAGE_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fits:
        return host, path, None, "allow"
    best = max(fits, key=lambda r: len(r[0] + r[1]))
    return host, path, best[0] + best[1], best[2]


def test_verdicts_equal_a_plain_loop(spark):
    rules = spark.createDataFrame(url_filters.LANGUAGE_RULES, url_filters.RULE_SCHEMA)
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(os.path.join(data_root(), folder, "pages.parquet"))
        got = sorted(tuple(r) for r in url_filters.judge(pages, rules).collect())
        assert got == sorted((r.page_id, *expected(r.url)) for r in pages.select("page_id", "url").collect())
    pages = spark.createDataFrame([(i, url, "x", 1) for i, url in enumerate(URLS)], "page_id long, url string, rule string, host int")
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge(pages, rules).collect()}
    assert got == {i: expected(url) for i, url in enumerate(URLS)}


def test_odd_rules_and_empty_tables(spark):
    rules = spark.createDataFrame([("a.com", None, "block"), ("A.com", "", "allow"), (None, "/", "block"), ("", "/", "block"), ("com", "/long", "block")], url_filters.RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://a.com"), (1, "http://a.com"), (2, "http://b.com/longer"), (3, "http://b.com/"), (4, "http://a.com/longer")], "page_id long, url string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in url_filters.judge(pages, rules).collect())
    assert got == [(1, "a.com", "block"), (1, "a.com", "block"), (2, "com/long", "block"), (3, None, "allow"), (4, "com/long", "block")]
    assert {r.verdict for r in url_filters.judge(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert url_filters.judge(pages.limit(0), rules).count() == 0


def test_strings_with_equal_digests_are_told_apart(tmp_path):
    rules = {f"host{i}.com/": i % 3 == 0 for i in range(200)}
    few = lambda text: len(text) % 3
    (tmp_path / "rules").write_bytes(url_filters.build_index(rules, few))
    index = url_filters.open_index(str(tmp_path / "rules"))
    wanted = [k.encode() for k in rules] + [b"host200.com/", b"other", b""]
    places = url_filters.find(index, wanted, few)
    assert [index.rule(i) for i in places[:200]] == wanted[:200] and (places[200:] == -1).all()
    assert [bool(index.blocks[i]) for i in places[:200]] == list(rules.values())
    assert (np.diff(index.digests.astype(int)) >= 0).all()
