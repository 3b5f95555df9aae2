"""Counts against plain Python, decoding against all label sequences, and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from replenish.llm.line_labels import ALL_CONTENT, FEATURES, LineLabeller, QualityRules, document_quality, good_documents, judged, learn, quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed]


def test_counts_equal_plain_python(spark, sf001):
    texts = [None, "", "\n \n", "a b\na b\na b \nA b", "é|ß <x>\r\n y z", "one two three four five six seven eight nine " * 9, "w " * 100_000]
    heading = "a heading of eight words above the text"
    texts.append(f"{heading}\n{heading.upper()}\n" + " ".join(f"w{i}" for i in range(20)))
    texts += [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").limit(300).collect()]
    got = judged(pa.array(texts, pa.string()), ALL_CONTENT, QualityRules())
    assert [list(x) for x in zip(*(got[c].to_pylist() for c in list(got)[:6]))] == [plain(t) for t in texts]


def test_decoding_finds_the_best_of_all_label_sequences():
    r = np.random.default_rng(1)
    features, bounds = r.normal(size=(14, FEATURES)), np.array([0, 0, 5, 6, 14, 14])
    model = LineLabeller(r.normal(size=FEATURES), r.normal(size=(2, 2)))
    gain, got = features @ model.weights, model.content(features, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        value = lambda s: sum(g for g, x in zip(gain[a:b], s) if x) + sum(model.stay[x, y] for x, y in zip(s, s[1:]))
        assert tuple(got[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=value)


def test_tells_good_from_bad_documents_it_has_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    model = learn(docs, labels.where("doc_id % 2 = 0"))
    rows = quality_report(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95
    assert document_quality(spark, sf001).count() == docs.count()


def test_keeps_columns_and_needs_no_labels(spark):
    docs = spark.createDataFrame([("a", 1, "word other " * 3 + " ".join(f"w{i}" for i in range(30)), 5), ("b", 2, None, 6)], "kept string, doc_id long, text string, n_words int")
    assert learn(docs, spark.createDataFrame([], "doc_id long, quality int")) is ALL_CONTENT
    left = good_documents(docs, ALL_CONTENT)
    assert left.schema == docs.schema and [r.kept for r in left.collect()] == ["a"]
    assert quality_report(docs.limit(0), ALL_CONTENT).count() == 0


def test_long_documents_are_sampled_alike_in_any_order(spark):
    rows = [(i, "\n".join(f"{'A line' if i % 2 else '# 12 |'} {i * j % 7} {'x' * (j % 5)}." for j in range(900)), i % 2) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    one, other = (learn(d.select("doc_id", "text"), docs.select("doc_id", "quality"), QualityRules(runs=2)) for d in (docs.coalesce(1), docs.orderBy(docs.doc_id.desc()).repartition(5)))
    assert np.array_equal(one.weights, other.weights) and np.array_equal(one.stay, other.stay)
