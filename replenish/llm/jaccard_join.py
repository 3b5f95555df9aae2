"""Groups documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Documents with equal sets are one class from the start. A class is
indexed under the rarest few of its shingles (its prefix): two sets that are
similar enough must share one of them. Shingles of many documents come last in
that order, so a common passage finds no partners unless it is nearly all of a text.

In a large group of near copies nearly everything would pair with everything.
So each prefix shingle first links its classes to one of them, the one with the
fewest rare shingles before it (an original rather than an edited copy), and
only classes still apart after that are compared pair by pair. No link between
components is lost, and no component is written out as pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.llm.components import connected_components
from replenish.llm.tables import corpus_table
from replenish.llm.words import counted, distinct, mix, shingles, slices, words_of
from replenish.plans.workspace import Workspace

#: Largest size kept for a hash range.
FULL = 255
#: Prefix shingles before each that are looked at for an earlier meeting of the same pair.
EARLIER = 8


@dataclass(frozen=True)
class JaccardJoin:
    """``n``: words in a shingle. ``percent``: least similarity, as a percentage.
    ``frequent``: how many of the most frequent shingles are known by their
    number of documents; all others count as equally rare. It sets the order in
    which shingles are indexed and so the speed, never the result, and bounds
    what each task holds (16 bytes each)."""

    n: int = 5
    percent: int = 80
    frequent: int = 1 << 18


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingles of each text."""
    row = 0
    for part in slices(batch):
        words = words_of(part.column("text"))
        for i in range(part.num_rows):
            yield row + i, distinct(shingles(words.hashes[words.bounds[i] : words.bounds[i + 1]], n))
        row += part.num_rows


def frequent_shingles(docs: DataFrame, rule: JaccardJoin, flush: int = 4_000_000, repeats: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, ascending by hash, with their document counts.

    Tasks count runs of ``flush`` shingles and report those found in ``repeats``
    documents or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, grams in _sets(batch, rule.n):
                held.append(grams)
                size += len(grams)
                if size >= flush:
                    yield report(held)
                    held, size = [], 0
        if held:
            yield report(held)

    def report(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, docs_of = counted(np.concatenate(held))
        often = docs_of >= repeats
        return pa.record_batch({"gram": grams[often].view(np.int64), "docs": docs_of[often]})

    top = (
        docs.select("text")
        .mapInArrow(count, "gram long, docs long")
        .groupBy("gram")
        .agg(F.sum("docs").alias("docs"))
        .orderBy(F.desc("docs"), "gram")
        .limit(rule.frequent)
        .toArrow()
    )
    grams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], top["docs"].to_numpy()[order]


def shingle_sets(docs: DataFrame, rule: JaccardJoin, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(id, n, sum, xor, prefix, parts)`` per document: the size of its set, a
    128-bit signature of the set, the shingles it is indexed under, rarest first,
    and how many shingles fall into each of about ``n / 4`` equal hash ranges."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = known.value
        for batch in batches:
            rows = []
            for _, grams in _sets(batch, rule.n):
                size, first = len(grams), grams
                keep = size - (rule.percent * size + 99) // 100 + 1 if size else 0
                if size and len(common):
                    at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                    docs_of = np.where(common[at] == grams, often[at], 0)
                    if docs_of.any():
                        first = grams[np.argsort(docs_of, kind="stable")]
                bits = max(4, (size // 4).bit_length())
                parts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
                total = np.add.reduce(grams) if size else np.uint64(0)
                rows.append((size, int(total.view(np.int64)), int(np.bitwise_xor.reduce(mix(grams)).view(np.int64)) if size else 0, first[:keep].view(np.int64), np.minimum(parts, FULL).astype(np.uint8).tobytes()))
            size, total, xor, prefix, parts = zip(*rows) if rows else [()] * 5
            yield pa.record_batch(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(total, pa.int64()), pa.array(xor, pa.int64()), pa.array(prefix, pa.list_(pa.int64())), pa.array(parts, pa.binary())],
                names=["id", "n", "sum", "xor", "prefix", "parts"],
            )

    return docs.select("id", "text").mapInArrow(describe, "id long, n long, sum long, xor long, prefix array<long>, parts binary")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter: what is left of both sets from the shared
    shingle on must be enough for the similarity asked for."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return left * (100 + percent) >= percent * (n + m)


def _may_be_similar(x: bytes, y: bytes, percent: int) -> bool:
    """Suffix filter: sets differ in at least as many shingles as the sizes of their hash ranges do."""
    p, q = sorted((np.frombuffer(x, np.uint8).astype(np.int64), np.frombuffer(y, np.uint8).astype(np.int64)), key=len)
    if max(p.max(), q.max()) == FULL:
        return True
    differ = np.abs(p - q.reshape(len(p), -1).sum(axis=1)).sum()
    return bool(differ * (100 + percent) <= (100 - percent) * (p.sum() + q.sum()))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, rule: JaccardJoin) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough, compared exactly.

    Sets whose sizes by hash range differ too much are told apart without
    their texts (a suffix filter); only texts of the remaining pairs are read."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([_may_be_similar(x, y, rule.percent) for x, y in shapes], pa.bool_()))

    pairs = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("parts").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("parts").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(filtered, "a long, b long")
    )
    pairs = Workspace.new(docs.sparkSession, "pairs").save(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = Workspace.new(docs.sparkSession, "pairs").save(docs.select("id", "text").join(wanted, "id").dropDuplicates(["id"]), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = _sets(batch.select(["a", "text"]), rule.n)
            right = _sets(pa.record_batch({"b": batch.column("b"), "text": batch.column("other")}), rule.n)
            linked = []
            for (_, x), (_, y) in zip(left, right, strict=True):
                both = len(x) + len(y)
                shared = both - len(distinct(np.concatenate([x, y])))
                linked.append(100 * shared >= rule.percent * (both - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.join(texts.withColumnRenamed("id", "a"), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "text", "other")
        .mapInArrow(compare, "a long, b long")
    )


def jaccard_groups(docs: DataFrame, rule: JaccardJoin = JaccardJoin(), id_column: str = "doc_id") -> DataFrame:
    """One row per document of ``docs``: ``(id_column, n_shingles, component_id)``.

    ``component_id`` is the least id that a document reaches over links, its own
    included. A null or empty text, or one of blanks, has an empty set and no
    links. A text with fewer words than a shingle is one shingle. Rows that
    repeat an id stay separate rows; ids should be unique, and where one stands
    for different texts, either of them is compared. A null id
    keeps its row with a null component. Other columns are ignored, whatever
    their names."""
    spark = docs.sparkSession
    work = Workspace.new(spark, "jaccard-join")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    sets = work.save(shingle_sets(docs, rule, frequent_shingles(docs, rule)), "sets")
    same = ["n", "sum", "xor"]
    classes = sets.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("id"), F.min_by("prefix", "id").alias("prefix"), F.min_by("parts", "id").alias("parts"))
    classes = work.save(classes, "classes")

    index = classes.select("id", "n", F.posexplode("prefix").alias("at", "gram"))
    index = work.save(index.join(index.groupBy("gram").count().where("count > 1"), "gram", "left_semi"), "index")

    centres = index.groupBy("gram").agg(F.min(F.struct("at", "n", "id")).alias("y")).select("gram", "y.*")
    tried = (
        index.alias("x").join(centres.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.id") != F.col("y.id")) & _may_link("x", "y", rule.percent))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    )
    tried = work.save(tried.distinct(), "tried")
    links = work.save(_verified(tried, classes, docs, rule), "links-to-centres")
    group = connected_components(links, work, "first").withColumnRenamed("component", "part")

    # A pair usually shares many shingles of its prefixes. One row for it will do, the first;
    # most others have a shared one among the few before them.
    earlier = F.collect_list("gram").over(Window.partitionBy("id").orderBy("at").rowsBetween(-EARLIER, -1))
    parted = index.join(group, "id", "left").withColumns({"part": F.coalesce("part", "id"), "earlier": earlier})
    by_part = parted.groupBy("gram", "part").count().groupBy("gram").agg(F.count("*").alias("parts"), F.max_by("part", F.struct("count", "part")).alias("main")).where("parts > 1")
    parted = work.save(parted.join(by_part.drop("parts"), "gram"), "parted")
    apart = (
        parted.where("part <> main").alias("x")
        .join(parted.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.part") != F.col("y.part")) & _may_link("x", "y", rule.percent) & ~F.arrays_overlap("x.earlier", "y.earlier") & ((F.col("y.part") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    links = links.union(work.save(_verified(apart, classes, docs, rule), "links-between"))
    group = connected_components(links, work, "all")

    component = classes.join(group, "id", "left").select(*same, F.coalesce("component", "id").alias("class_component"))
    return sets.join(component, same, "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("class_component", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all ``documents``: three-word shingles, similarity 0.9."""
    return jaccard_groups(corpus_table(spark, root, "documents", "doc_id", "text"), JaccardJoin(n=3, percent=90))


def one_per_group(docs: DataFrame, rule: JaccardJoin = JaccardJoin()) -> DataFrame:
    """``docs`` with only the first document of each group of near-copies, all columns kept."""
    kept = jaccard_groups(docs, rule).where("doc_id = component_id OR doc_id IS NULL").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
