"""Strict formats against Python's regular expressions; context against planted data."""

from __future__ import annotations

import hashlib
import random
import re

from replenish.llm.personal_data import document_personal_data, personal_data


def luhn(x):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(x)))) % 10 == 0


def strict(text):
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    ]
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m.group())]
    return [sum(f[1] == i for f in found) for i in range(4)], ",".join(f[2] for f in sorted(found))


def test_strict_formats_equal_regular_expressions(spark):
    r = random.Random(8)
    # Invented data: fragments of addresses and numbers in random order.
    parts = ["a@b.c", "x_y@z-1.org.", "@", ".", "1.2.3.4", "300.1.1.1", "0001.2.3.255", "+1 (523) 555-1055", "+49-30 1234567", "4111 1111 1111 1111", "4379362835490466", "-", " ", "é🙂", "\n", "7", "+", "word", "a@b", "_", "%"]
    texts = [None, "", "a@b.c_d@e.f", "9" * 40_000, "a" * 60_000 + "@", "a@b" + ".c" * 9000] + ["".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    rows = sorted(personal_data(docs.union(docs.limit(9)).repartition(6)).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts) + 9
    for x in rows:
        counts, spans = strict(texts[x.doc_id])
        assert [x.n_email, x.n_ip, x.n_card, x.n_phone] == counts, texts[x.doc_id]
        assert x.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert set(spans.split(",")) - {""} <= set(x.spans.split(","))
    assert personal_data(docs.limit(0)).count() == 0


def test_reliable_words_vouch_for_numbers_without_country_code(spark, sf0001):
    # Invented telephone numbers and order numbers.
    texts = [f"please call: +1 555 010 {1000 + i} today, order {5550000 + i}" for i in range(40)] + ["Call 555-0142 now", "order 5550142", "call me"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert got[40] == "phone:5:13" and got[41] == got[42] == "" and got[0].count(":") == 2
    assert document_personal_data(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_no_pattern_vouches_for_itself(spark):
    """Invented: behind "ref" stand nine telephone numbers known from elsewhere and eleven order numbers."""
    texts = [f"ref +1 555 010 {1000 + i}." for i in range(9)] + [f"ref 55501{i:02}77." for i in range(11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data(docs).collect()}
    assert all(got[i] for i in range(9)) and not any(got[i] for i in range(9, 20))


def test_recall_and_precision_of_planted_contexts(spark):
    """Invented numbers and addresses between phrases that mark them, and numbers of the same shape between others."""
    r = random.Random(5)
    filler = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(r.randrange(3, 9)))
    number = lambda: f"{r.randrange(200, 999)} {r.randrange(200, 999)} {r.randrange(1000, 9999)}"
    marks = ["my phone no {}", "{} is my number", "call {}", "batch no {}", "lot {}", "{} were sold"]
    texts, planted = [], set()
    for i in range(1200):
        mark = marks[i % 6]
        strict_one = i % 6 < 3 and r.random() < 0.9
        texts.append(f"{filler()}. {mark.format(('+1 ' if strict_one else '') + number())}, {filler()}")
        if i % 6 < 3:
            planted.add(i)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id for x in personal_data(docs).collect() if "phone" in x.spans}
    assert len(found & planted) >= 0.95 * len(planted) and len(found - planted) <= 0.01 * len(texts)
