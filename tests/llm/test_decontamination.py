"""Benchmark items found in documents, against a count over all pairs."""

from __future__ import annotations

import random
import re

import pytest

from replenish.llm.decontamination import Containment, contained_items, without_leaks


def grams(text, n=5):
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())
    k = min(n, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


@pytest.mark.parametrize("bits", [6, 24])
def test_equals_count_over_all_pairs(spark, bits):
    r = random.Random(bits)
    text = lambda n: " ".join(r.choice("abcdefghij") + str(r.randrange(9)) for _ in range(n))
    # Invented items, some equal or nearly so; documents hold them whole, edited, in pieces or not at all.
    items = [(i, text(r.choice([3, 8, 20, 60]))) for i in range(20)] + [(20, None), (21, ""), (22, "yes it is")]
    items.append((23, items[3][1]))
    docs = [(0, None), (1, ""), (2, "Yes, it is!"), (3, "well yes it is"), (4, "x")]
    for i in range(5, 90):
        words = r.choice(items[:20])[1].split(" ")
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = "new"
        docs.append((i, f"{text(r.randrange(300))}\n{', '.join(words).upper()}. {text(r.randrange(300))}"))
    docs.append(docs[7])
    expected = {
        (d, i, len(grams(b)), len(grams(a) & grams(b)))
        for d, a in docs for i, b in items
        if grams(b) and 100 * len(grams(a) & grams(b)) >= 80 * len(grams(b))
    }
    df = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, n int").repartition(4)
    rows = contained_items(df, spark.createDataFrame(items, "item_id int, text string"), Containment(filter_bits=bits)).collect()
    assert {tuple(x)[:4] for x in rows} == expected and len(rows) == len(expected) > 15


def test_documents_with_items_go(spark):
    docs = spark.createDataFrame([("x", 1, "a b c d e f g h"), ("y", 2, "a b c d"), ("z", None, None)], "source string, doc_id long, text string")
    items = spark.createDataFrame([(1, "B C d e F g")], "item_id int, text string")
    left = without_leaks(docs, items)
    assert left.columns == docs.columns and sorted(x.source for x in left.collect()) == ["y", "z"]
    assert without_leaks(docs, items.limit(0)).count() == 3
    assert contained_items(docs.limit(0), items).count() == 0
