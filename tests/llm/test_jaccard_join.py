"""Near-copy groups against a comparison of all pairs of sets."""

from __future__ import annotations

import random
import re

import pytest

from replenish.llm.components import connected_components
from replenish.llm.jaccard_join import JaccardJoin, jaccard_groups, one_per_group
from replenish.plans.workspace import Workspace


def brute(rows, n, percent):
    sets = []
    for _, text in rows:
        words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        k = min(n, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x in range(len(rows)):
        for y in range(x):
            a, b = sets[x], sets[y]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                i, j = sorted((root(rows[x][0]), root(rows[y][0])))
                parent[j] = i
    return {(i, len(s), root(i)) for (i, _), s in zip(rows, sets)}


def made_up_texts(seed):
    """Invented texts: originals, exact and edited copies, chains of edits, a shared passage."""
    r = random.Random(seed)
    word = lambda: r.choice("the of and a in to Is on by") if r.random() < 0.2 else f"w{r.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two", "one two three", "x " * 500]
    for _ in range(12):
        text = [word() for _ in range(r.choice([8, 30, 90, 200]))] + (passage if r.random() < 0.5 else [])
        for _ in range(12):
            texts.append(" ".join(text))
            copy = text if r.random() < 0.6 else text[:]
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = word()
            texts.append("\n".join(copy))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 60)])
def test_equals_comparison_of_all_pairs(spark, n, percent):
    rows = made_up_texts(n)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n string, id int").repartition(5)
    got = {tuple(r) for r in jaccard_groups(docs, JaccardJoin(n, percent)).collect()}
    assert got == brute(rows, n, percent)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", 1), (2, "a b c d e f", 2), (5, "", 3), (6, None, 4), (7, "q r s t u", 5)], "doc_id long, text string, n int")
    assert sorted(r.n for r in one_per_group(docs).collect()) == [2, 3, 4, 5]
    assert one_per_group(docs).columns == docs.columns
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.id: r.component for r in connected_components(df, Workspace.new(spark, "test"), "t").collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 200)}
