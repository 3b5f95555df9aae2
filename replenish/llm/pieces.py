"""Encodes texts into the ids of a SentencePiece model and back.

No piece of a usual model reaches from the end of a word over the blank after it.
There a text can be cut without changing its ids, so a text of any length is
encoded in stretches between blanks, each distinct stretch once, and the ids are put in a row.
They equal those that the library gives for the whole text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from replenish.llm.tables import corpus_table
from replenish.llm.words import slices

#: How a model writes a blank.
BLANK = "▁"
#: Blanks and the word after them, or the blanks at a text's end.
STRETCH = re.compile(" *[^ ]+| +")
#: Stretches whose ids a process keeps at a time.
KEPT = 100_000


class Pieces:
    """A loaded model. ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.pieces):
            raise ValueError("a piece of this model reaches over the end of a word")
        self.data = [bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else b"" if self.library.is_control(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(self.pieces)]
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The library puts a blank before what it encodes, which stands for the first of a stretch.
        cut = [STRETCH.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > KEPT:
            self.known.clear()
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        self.known.update(zip(new, self.library.encode([x[1:] for x in new], num_threads=1)))
        # A lone blank is nothing to the library.
        self.known[" "] = [self.library.piece_to_id(BLANK)]
        return [list(chain.from_iterable(map(self.known.__getitem__, c))) for c in cut]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.data.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Reads a model from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole ``text``; a null or empty
    text has none. A column of that name is replaced. Rows are independent."""
    held, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(held.value)
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                ids = pieces.encode([t or "" for t in part.column("text").to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, flat)], names=[*part.schema.names, "ids"])

    return docs.mapInArrow(encode, StructType(list(docs.schema)).add("ids", ArrayType(IntegerType())))


def decoded(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with ``decoded``, the text that ``ids`` stand for; null ids stand for an empty one."""
    held, rows = rows.sparkSession.sparkContext.broadcast(model), rows.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(held.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids").fill_null([])
                flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())[:-1]
                yield pa.record_batch([*part.columns, pa.array([pieces.decode(x.tolist()) for x in np.split(flat, ends)], pa.string())], names=[*part.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType(list(rows.schema)).add("decoded", "string"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of all ``documents``, and whether they decode to the very text.
    Only a text that holds the model's own sign for a blank does not."""
    model = model_file()
    rows = decoded(encoded(corpus_table(spark, root, "documents", "doc_id", "text"), model), model)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
