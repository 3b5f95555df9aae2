"""Globs against regular expressions, and the verdicts against the rules read one by one."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa

from replenish.llm.url_filter import PAGES, SITES, Automaton, judged_urls, page_verdicts


def as_regex(glob):
    return re.compile("".join({"*": "[^/]*"}.get(x, ".*" if x.startswith("**") else re.escape(x)) for x in re.findall(r"\*+|[^*]", glob)), re.S)


def test_all_globs_at_once_equal_regular_expressions():
    r = random.Random(3)
    globs = ["", "*", "**", "a*b**c", "*.x/**", "a" * 90, "é*", "***a", "*a*"] + ["".join(r.choice(["a", "b", "/", "*", "**", "."]) for _ in range(r.randrange(12))) for _ in range(150)]
    texts = ["", None, "a" * 90, "éa", "\n"] + ["".join(r.choice("ab/.") for _ in range(r.randrange(14))) for _ in range(400)]
    got = Automaton(globs).matches(pa.array(texts, pa.string()))
    for i, g in enumerate(globs):
        assert got[:, i].tolist() == [bool(as_regex(g).fullmatch(t or "")) for t in texts], g


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        host = host.translate({i: i + 32 for i in range(65, 91)})
    fits = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if any(as_regex(r.glob).fullmatch(host + path) for r in PAGES) else "allow"


def test_verdicts_equal_rules_read_one_by_one(spark, sf001):
    odd = [None, "", "no url", "http://", "://ORG/", "http://a.ORG", "http://a.org/?x", "http://x.example.org/en/12", "http://notorg/", "http://e.com/x.org/", "http://a.com/fr/://b.org/", "http://É.org/\nx", "http://ads.x.net/a", "http://x.net/login", "http://a.org:80/", "h://x.org/" + "y" * 60_000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(odd)], "page_id int, url string, host string")
    assert [tuple(r)[1:] for r in sorted(judged_urls(pages).collect())] == [expected(u) for u in odd]
    urls = {r.page_id: r.url for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    rows = page_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls) and all(tuple(r)[1:] == expected(urls[r.page_id]) for r in rows)
    assert judged_urls(pages.limit(0)).count() == 0
