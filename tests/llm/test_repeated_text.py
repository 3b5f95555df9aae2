"""Repeated stretches of text against a table of every stretch."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from replenish.llm import repeated_text
from replenish.llm.repeated_text import merged, without_repeats
from replenish.plans.workspace import Workspace


def brute(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    rows = []
    for t in texts:
        gone = set()
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone.update(range(i, i + size))
        spans = sum(i - 1 not in gone for i in gone)
        rows.append((len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone)))
    return rows


def made_up_texts(seed, size):
    """Invented texts that quote shared passages from a little below to far above ``size`` bytes."""
    r = random.Random(seed)
    some = lambda n: "".join(r.choices("ab cdé\n", k=n))
    passages = [some(r.choice([size - 2, size - 1, size, size + 1, size + 5, 2 * size, 5 * size])) for _ in range(25)]
    texts = [None, "", "a", "é" * size * 4, "ab" * size * 2, "x" * (size - 1), "x" * (size - 1)]
    for _ in range(120):
        text = some(r.randrange(size))
        for _ in range(r.randrange(4)):
            passage = r.choice(passages)
            cut = r.randrange(len(passage)) if r.random() < 0.4 else 0
            text += passage[cut:] + some(r.choice([0, 1, 3, size]))
        texts.append(text)
    return texts + texts[-3:]


def check(spark, texts, size):
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, id int, spans string")
    rows = without_repeats(docs.repartition(4), Workspace.new(spark, "test"), size).collect()
    got = Counter((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in rows)
    assert got == Counter((i // 2, *row) for i, row in enumerate(brute(texts, size)))


@pytest.mark.parametrize("size", [20, 33, 200])
def test_equals_a_table_of_all_stretches(spark, size):
    check(spark, made_up_texts(size, size), size)


def test_many_small_runs_and_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "RUN_SUFFIXES", 50)
    monkeypatch.setattr(repeated_text, "MAX_SPLITTERS", 5)
    check(spark, made_up_texts(1, 30), 30)


def test_common_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "COMMON", 4)
    check(spark, made_up_texts(2, 40), 40)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs, Workspace.new(spark, "test")).count() == 0


def test_merge_of_front_coded_runs():
    r = random.Random(4)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted(bytes(r.choices(b"ab", k=r.randrange(9))) for _ in range(r.randrange(12))) for _ in range(k)]
        common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        coded = [iter([(common(run[i - 1], s) if i else 0, s) for i, s in enumerate(run)]) for run in runs]
        got = list(merged(coded))
        assert [s for _, s in got] == sorted(s for run in runs for s in run)
        assert all(shared == common(a, b) for (_, a), (shared, b) in zip(got, got[1:]))
