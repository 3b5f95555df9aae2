"""Ids equal the library's for whole texts, and decode to the texts."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

from replenish.llm.pieces import decoded, document_pieces, encoded, model_file


def test_equals_the_library_and_round_trips(spark, sf0001):
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b   c    ", "\n", "x\n y \n\n z", "é漢字🙂 \t\x00 ß", "<s> </s> <0x41>", "word " * 50_000, "y" * 30_000, " " * 40]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    docs = spark.createDataFrame([(t, i, "old") for i, t in enumerate(texts)], "text string, doc_id int, ids string").repartition(3)
    model = model_file()
    rows = sorted(decoded(encoded(docs, model), model).collect(), key=lambda r: r.doc_id)
    library = SentencePieceProcessor(model_proto=model)
    for r, t in zip(rows, texts, strict=True):
        assert r.ids == library.encode(t or ""), repr(t)[:80]
        assert r.decoded == (t or "")
    assert encoded(docs.limit(0), model).count() == 0
    assert all(r.round_trip for r in document_pieces(spark, sf0001).collect())
