"""Counts tokens by field and line, of documents that are encoded whole.

A model reads a record as one text: its fields in a row with a blank between
them. Encoding each part by itself would give other tokens than it sees, so the
record is encoded once. The lengths of its tokens give their places, which are
matched with the places of the lines. A token that reaches over a boundary counts
for the line that holds most of its bytes, at a tie for the first of them. So the
counts of all lines add up to the tokens of the record."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from replenish.llm.pieces import BLANK, Pieces, _loaded, model_file
from replenish.llm.tables import corpus_table
from replenish.llm.words import slices


def owners(starts: np.ndarray, ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token ``[start, end)`` the section that it counts for, and whether it
    touches others. Sections follow each other without gaps."""
    first, last = (np.searchsorted(section_ends, x, side="right") for x in (starts, ends - 1))
    owner, over = first.copy(), np.flatnonzero(first != last)
    start, end, first, last = starts[over], ends[over], first[over], last[over]
    most, best = section_ends[first] - start, first.copy()
    for k in range(1, int((last - first).max(initial=0)) + 1):
        at = np.minimum(first + k, last)
        held = np.minimum(end, section_ends[at]) - section_ends[at - 1]
        better = held > most
        most[better], best[better] = held[better], at[better]
    owner[over] = best
    return owner, over


def _counts(pieces: Pieces, sizes: np.ndarray, records: list[list[str]]) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Lines in each field of each record; tokens of each line; and how many of them reach into others."""
    ids = pieces.encode([" ".join(r) for r in records])
    lines = [[[len(x) + 1 for x in field.encode().split(b"\n")] for field in r] for r in records]
    section_ends = np.cumsum([n for r in lines for field in r for n in field])
    bases = np.cumsum([0, *(sum(map(sum, r)) for r in lines)])[:-1]
    n_ids = np.array([len(x) for x in ids])
    length = sizes[np.fromiter((i for x in ids for i in x), np.int32, int(n_ids.sum()))]
    place = np.cumsum(length)
    before = np.concatenate([[0], place])[np.cumsum(n_ids) - n_ids]
    # The model puts a blank before a text, which is none of its bytes.
    ends = place + np.repeat(bases - before - 1, n_ids)
    starts = np.maximum(ends - length, np.repeat(bases, n_ids))
    owner, over = owners(starts, np.maximum(ends, starts + 1), section_ends)
    count = lambda x: np.bincount(x, minlength=len(section_ends))
    return [[len(field) for field in r] for r in lines], count(owner), count(owner[over])


def line_tokens(docs: DataFrame, model: bytes, fields: Sequence[str] = ("text",), key: str = "doc_id") -> DataFrame:
    """``(key, field, line, n_tokens, n_shared)``: one row for each line of each field
    of each row of ``docs``, lines counted from 0. ``n_shared`` of its tokens reach
    into a neighbouring line or field. A break belongs to the line that it ends.

    A null field is an empty one, and an empty one has one line. Rows are
    independent: those that repeat a key, or have none, are counted each. Other
    columns are not looked at."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"f{i}" for i in range(len(fields))]
    docs = docs.select(docs[key], *(docs[f].cast("string").alias(n) for f, n in zip(fields, names, strict=True)))
    schema = StructType([docs.schema[0]]).add("field", "string").add("line", "integer").add("n_tokens", "long").add("n_shared", "long")
    arrow = pa.array(fields, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(held.value)
        sizes = np.array([len(x) for x in pieces.data], np.int64)
        for batch in batches:
            for part in slices(batch, names[-1], most=2 << 20):
                columns = [[(x or "").replace(BLANK, " ") for x in part.column(n).to_pylist()] for n in names]
                n_lines, n_tokens, n_shared = _counts(pieces, sizes, list(zip(*columns)))
                per_field = np.array(n_lines).ravel()
                row = np.repeat(np.arange(len(per_field)), per_field)
                line = np.arange(len(row)) - np.repeat(np.cumsum(per_field) - per_field, per_field)
                ids = part.column(0).take(pa.array(row // len(names)))
                columns = [ids, arrow.take(pa.array(row % len(names))), pa.array(line, pa.int32()), pa.array(n_tokens, pa.int64()), pa.array(n_shared, pa.int64())]
                yield pa.record_batch(columns, names=schema.names)

    return docs.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all ``documents`` by field and line, each read as its source, language and text."""
    fields = ("source", "lang", "text")
    return line_tokens(corpus_table(spark, root, "documents", "doc_id", *fields), model_file(), fields)
