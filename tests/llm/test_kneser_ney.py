"""The bigram model against the textbook formulas over plain dictionaries, and by held-out accuracy."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from replenish.llm.kneser_ney import document_scores, score, train


def discounts(counts):
    n = Counter(counts)
    if not all(n[k] for k in range(1, 5)):
        return lambda c: 0.5 * min(c, 3)
    y = n[1] / (n[1] + 2 * n[2])
    d = {k: min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1 * k), 0.95 * k) for k in (1, 2, 3)}
    return lambda c: d[min(c, 3)] if c else 0.0


def tokens(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def textbook(training, texts):
    words = Counter(w for t in training for w in tokens(t))
    pairs = Counter((a, b) for t in training for a, b in zip(["<s>", *tokens(t)], tokens(t)))
    words_before = {**words, "<s>": len(training)}
    after, follows = defaultdict(list), Counter(b for _, b in pairs)
    for (a, _), c in pairs.items():
        after[a].append(c)
    d, e = discounts(pairs.values()), discounts(follows.values())
    mass = sum(map(e, follows.values())) / len(pairs)
    n, v = sum(words.values()), len(words)
    for t in texts:
        total = base = 0.0
        for a, b in zip(["<s>", *tokens(t)], tokens(t)):
            p = max(follows[b] - e(follows[b]), 0) / len(pairs) + mass / (v + 1)
            if a == "<s>" or a in words:
                c = pairs[a, b]
                p = (max(c - d(c), 0) + sum(map(d, after[a])) * p) / words_before[a]
            total, base = total + math.log10(p), base + math.log10((words[b] + 1) / (n + v + 1))
        yield len(tokens(t)), sum(w in words for w in tokens(t)), n, base, total


def test_equals_textbook_and_beats_word_counts(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    rows = docs.collect()
    training = [r.text for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 != 2]
    got = {r.doc_id: r for r in document_scores(spark, sf0001).collect()}
    assert len(got) == len(rows)
    for r, (n, known, total, base, log) in zip(rows, textbook(training, [r.text for r in rows])):
        g = got[r.doc_id]
        assert (g.n_tokens, g.n_known, g.train_tokens) == (n, known, total)
        assert g.base_score == pytest.approx(base) and g.score == pytest.approx(log, rel=1e-5)
    held = [r for r in got.values() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_texts_and_columns(spark):
    texts = [None, "", " \n", "A a é", "a a É", "word " * 5000, "x" * 700_000]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts * 2)], "score_id long, text string, score double").repartition(3)
    rows = score(docs, train(docs)).orderBy("score_id").collect()
    for r, x in zip(rows, textbook(texts * 2, texts * 2), strict=True):
        assert tuple(r)[1:] == pytest.approx(x, rel=1e-5)
    empty = train(docs.limit(0))
    assert [r.score for r in score(docs, empty).collect()] == [0.0] * 14 and score(docs.limit(0), empty).count() == 0
