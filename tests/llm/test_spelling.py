"""Near words and spelling groups against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from replenish.llm.spelling import near_pairs, near_words, spelling_groups
from replenish.plans.workspace import Workspace


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def brute(texts, min_length, min_count):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    forms, rows = {}, set()
    others = {w: [v for v in words if near(w, v)] for w in words}
    for w, n in words.items():
        best = min(others[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(others[w]), words.get(forms[w])))
    return rows


@pytest.mark.parametrize("half", [0, 1, 2])
def test_near_pairs_of_sorted_words(half):
    r = random.Random(half)
    for letters in ("ab", "abc", "aé"):
        for _ in range(40):
            words = sorted({"".join(r.choices(letters, k=r.randrange(max(1, half), 8))) for _ in range(40)})
            got = {(int(a), int(b)) for i, j in near_pairs(np.array(words), half) for a, b in zip(i, j)}
            pairs = [(a, b) for a in range(len(words)) for b in range(len(words))]
            assert got == {(a, b) for a, b in pairs if near(words[a], words[b]) and words[a][:half] == words[b][:half]}


def made_up_texts(seed):
    """Invented words over few letters, some very frequent, in texts with odd ones among them."""
    r = random.Random(seed)
    words = ["".join(r.choices("abCé", k=r.choice([1, 5, 6, 6, 7, 8, 12]))) for _ in range(150)]
    texts = [None, "", " 12 .", "× x", "long" * 5000, "long" * 5000]
    for w in words:
        texts += [f"{w} {w}, {w}\n{w}-{w.lower()}"] * r.choice([1, 1, 2, 6, 30, 160])
    return texts


@pytest.mark.parametrize("seed,min_length,min_count", [(1, 6, 5), (2, 1, 1)])
def test_groups_equal_comparison_of_all_words(spark, seed, min_length, min_count):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    rows = spelling_groups(docs, Workspace.new(spark, "test"), min_length, min_count).collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == brute(texts, min_length, min_count)


def test_result_does_not_depend_on_the_number_of_lists(spark):
    words = Counter(w for t in made_up_texts(3) for w in (t or "").lower().split() if w.isalpha())
    vocabulary = spark.createDataFrame(list(words.items()), "word string, n long")
    once, cut = ({tuple(r) for r in near_words(vocabulary, lists).collect()} for lists in (1, 7))
    assert once == cut and once


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_groups(docs, Workspace.new(spark, "test")).count() == 0
    assert spelling_groups(docs.limit(0), Workspace.new(spark, "test")).count() == 0
