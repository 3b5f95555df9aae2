"""Tokens by line against the places that the library itself gives for whole texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from replenish.llm.pieces import model_file
from replenish.llm.token_counts import document_token_counts, line_tokens, owners


def by_hand(library, fields):
    """``{(field, line): tokens}`` from the places in bytes that the library gives."""
    text, part = " ".join(fields), []
    for f, field in enumerate(fields):
        for i, line in enumerate(field.split("\n")):
            part += [(f, i)] * (len(line.encode()) + 1)
    found, shared = Counter({p: 0 for p in part}), Counter()
    pieces = library.encode(text, return_type="proto").pieces if text else []
    for p in pieces:
        held = Counter(part[p.begin:p.end])
        # The bytes of a character that no piece holds have their place only from the last on.
        owner = max(held, key=lambda x: (held[x], (-x[0], -x[1]))) if held else part[min(p.begin, len(part) - 1)]
        found[owner] += 1
        shared[owner] += len(held) > 1
    return found, shared


def test_equals_the_library(spark, sf0001):
    # Invented texts.
    rows = [(1, "a", "one two\nthree"), (1, "a", "one two\nthree"), (2, None, None), (3, "", ""), (4, " b ", "\n\n x \n"), (None, "c", "▁d▁ e"), (5, "title", "word " * 30_000 + "\nlast")]
    rows += [(100 + i, r.lang, r.text) for i, r in enumerate(spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(40).collect())]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, head string, text string, line int").repartition(3)
    model = model_file()
    library = SentencePieceProcessor(model_proto=model)
    got, shared, expected, crossing = Counter(), Counter(), Counter(), Counter()
    for r in line_tokens(docs, model, ("head", "text")).collect():
        got[r.doc_id, r.field, r.line] += r.n_tokens
        shared[r.doc_id, r.field, r.line] += r.n_shared
    for key, *fields in rows:
        found, over = by_hand(library, [f or "" for f in fields])
        for (f, line), n in found.items():
            expected[key, ("head", "text")[f], line] += n
            crossing[key, ("head", "text")[f], line] += over[f, line]
    assert dict(got) == dict(expected)
    assert dict(shared) == dict(crossing) and sum(shared.values()) > 0
    assert line_tokens(docs.limit(0), model).count() == 0


def test_a_token_counts_for_the_section_with_most_of_it():
    ends = np.array([4, 5, 9, 20])
    owner, over = owners(np.array([0, 3, 2, 3, 8]), np.array([4, 5, 6, 9, 20]), ends)
    assert owner.tolist() == [0, 0, 0, 2, 3] and over.tolist() == [1, 2, 3, 4]


def test_every_document_has_its_lines(spark, sf0001):
    docs = {r.doc_id: (r.text or "").count("\n") + 3 for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    assert Counter(r.doc_id for r in document_token_counts(spark, sf0001).collect()) == docs
