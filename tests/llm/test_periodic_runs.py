"""Lyndon words and runs against their definitions."""

from __future__ import annotations

import random
import re

import numpy as np

from replenish.llm.periodic_runs import lyndon_lengths, periodic_runs, runs


def brute_runs(words):
    n, found = len(words), []
    for period in range(1, n):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            smallest = not any(all(words[t] == words[t + q] for t in range(i, i + length - q)) for q in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(r, kinds):
    """Phrases over a few invented words, each repeated a few times."""
    words = []
    for _ in range(r.randrange(1, 8)):
        words += r.choices(range(kinds), k=r.randrange(1, 7)) * r.randrange(1, 7)
    return words


def test_longest_lyndon_words():
    r = random.Random(1)
    for _ in range(500):
        s = r.choices(range(r.randrange(1, 4)), k=r.randrange(1, 18))
        lyndon = lambda w: all(w < w[i:] for i in range(1, len(w)))
        assert lyndon_lengths(s) == [max(k for k in range(1, len(s) - i + 1) if lyndon(s[i : i + k])) for i in range(len(s))]


def test_runs_equal_their_definition():
    r = random.Random(2)
    for _ in range(500):
        words = made_up_words(r, 3)
        assert runs(np.array(words, np.uint64)) == brute_runs(words)


def test_documents(spark):
    r = random.Random(3)
    texts = [None, "", " \t", "a", "A a A a A a a a", "x " * 5000, ("a b c " * 4000 + "d ") * 2, "é\n" * 6]
    texts += [r.choice([" ", "\n", "  "]).join(f"w{w}" for w in made_up_words(r, 40)) for _ in range(60)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, n_words int")
    rows = periodic_runs(docs.coalesce(1)).collect()
    assert [r.doc_id for r in rows] == [i // 2 for i in range(len(texts))]
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert row.n_words == len(words)
        expected = brute_runs(words) if len(words) < 2000 else [(run.start, run.length, run.period) for run in row.runs]
        assert [(run.start, run.length, run.period) for run in row.runs] == expected
        repeats = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert [tuple(run) for run in rows[5].runs] == [(0, 5000, 1)]
    assert [tuple(run) for run in rows[6].runs] == [(0, 12000, 3), (12001, 12000, 3)]
    assert periodic_runs(docs.limit(0)).count() == 0
