"""Finds the test items of a benchmark inside long documents.

An item is contained in a document when the document has at least a given share
of the item's word shingles, wherever they stand. Items are partitioned by
size; each size has its own length of MinHash sketch: the item's smallest
shingle hashes, one more than may be missing. So every document that contains an
item has at least one value of its sketch, and the search misses none, however
long the document. What the sketches find is then counted exactly."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import corpus_table
from replenish.llm.words import NOT_ALPHANUMERIC, distinct, shingles, slices, words_of
from replenish.plans.workspace import Workspace


@dataclass(frozen=True)
class Containment:
    """``n``: words in a shingle. ``percent``: least share of an item's shingles.
    ``filter_bits``: size, as a power of two from 6 on, of the bit map of item
    shingles that every task holds. A fuller map lets more shingles through to the join;
    the result does not depend on it."""

    n: int = 5
    percent: int = 80
    filter_bits: int = 24


def item_shingles(items: DataFrame, rule: Containment) -> DataFrame:
    """``(item_id, n, gram, sketched)``: the distinct shingles of each item, and
    whether they are in its sketch. An item without words has none. Rows that
    repeat an ``item_id`` with another text are different items under one id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("text"), NOT_ALPHANUMERIC)
            for i, item in enumerate(batch.column("item_id")):
                grams = distinct(shingles(words.hashes[words.bounds[i] : words.bounds[i + 1]], rule.n))
                size = len(grams)
                sketch = size - (rule.percent * size + 99) // 100 + 1
                yield pa.record_batch(
                    {
                        "item_id": pa.array([item.as_py()] * size, pa.int64()),
                        "version": pa.array([int(np.add.reduce(grams).view(np.int64)) if size else 0] * size, pa.int64()),
                        "n": pa.array([size] * size, pa.int64()),
                        "gram": grams.view(np.int64),
                        "sketched": pa.array(np.arange(size) < sketch),
                    }
                )

    rows = items.select(F.col("item_id").cast("long"), "text").distinct()
    return rows.mapInArrow(describe, "item_id long, version long, n long, gram long, sketched boolean").distinct()


def _bit_map(grams: DataFrame, bits: int) -> np.ndarray:
    """One bit for each value of a shingle's lowest ``bits`` bits: 2^bits / 8 bytes, whatever the input."""
    word = F.shiftright(F.expr(f"gram & {(1 << bits) - 1}"), 6).alias("word")
    words = grams.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, CAST(gram & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def contained_items(docs: DataFrame, items: DataFrame, rule: Containment = Containment()) -> DataFrame:
    """``(doc_id, item_id, n_item, n_shared, containment)`` for every document that
    contains an item; ``n_item`` counts the item's distinct shingles.

    Words are runs of letters and digits without regard to the case of A-Z, so
    punctuation does not hide a copy. An item of fewer words than a shingle is
    found only in a text of the same words. Null and empty texts contain and
    are contained in nothing. Rows that repeat a ``doc_id`` count as one text.
    Other columns are ignored."""
    spark = docs.sparkSession
    work = Workspace.new(spark, "decontamination")
    grams = work.save(item_shingles(items, rule), "items")
    known = spark.sparkContext.broadcast(_bit_map(grams, rule.filter_bits))
    mask = np.uint64((1 << rule.filter_bits) - 1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), NOT_ALPHANUMERIC)
                counts = np.diff(words.bounds)
                runs = shingles(words.hashes, rule.n)
                row = np.repeat(np.arange(len(counts)), counts)
                if len(words.hashes) >= rule.n:
                    whole = row[: len(runs)] == row[rule.n - 1 :]
                    runs, row = runs[whole], row[: len(whole)][whole]
                else:
                    runs, row = runs[:0], row[:0]
                short = np.flatnonzero((counts > 0) & (counts < rule.n))
                if len(short):
                    runs = np.concatenate([runs, *(shingles(words.hashes[words.bounds[i] : words.bounds[i + 1]], rule.n) for i in short)])
                    row = np.concatenate([row, short])
                at = runs & mask
                hit = (table[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
                yield pa.record_batch([part.column("doc_id").take(pa.array(row[hit])), pa.array(runs[hit].view(np.int64))], names=["doc_id", "gram"])

    hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(probe, "doc_id long, gram long")
    hits = work.save(hits.join(grams.select("gram").distinct(), "gram", "left_semi").distinct(), "hits")
    found = hits.join(grams.where("sketched"), "gram").select("doc_id", "item_id", "version").distinct()
    item = ["item_id", "version"]
    return (
        hits.join(grams, "gram").join(found, ["doc_id", *item], "left_semi")
        .groupBy("doc_id", *item).agg(F.first("n").alias("n_item"), F.count("*").alias("n_shared"))
        .where(F.col("n_shared") * 100 >= F.col("n_item") * rule.percent)
        .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_item", "n_shared"), F.col("n_shared") / F.col("n_item")).alias("best"))
        .select("doc_id", "item_id", "best.*", (F.col("best.n_shared") / F.col("best.n_item")).alias("containment"))
    )


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``: five-word shingles, containment 0.8."""
    return contained_items(corpus_table(spark, root, "documents", "doc_id", "text"), corpus_table(spark, root, "benchmark", "item_id", "text"))


def without_leaks(docs: DataFrame, items: DataFrame, rule: Containment = Containment()) -> DataFrame:
    """``docs`` without the documents that contain an item, all columns kept."""
    return docs.join(contained_items(docs, items, rule).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
