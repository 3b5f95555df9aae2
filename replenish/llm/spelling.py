"""Groups the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into
the other. A word's form is its near word of most occurrences, if that one is much
more frequent; following forms leads from a misspelling to its root.

Near words are found by dynamic programming over sorted lists. Neighbours in a
sorted list share a prefix, so the rows of the edit matrix for that prefix are
computed once for the whole range of words that have it, and a range is skipped
as soon as its prefix is more than one edit away. Only the three cells around
the diagonal can hold a distance of one.

Two near words share their first or their last half. So each word is looked up
among the words of its length with the same first half, and among those with the
same last half, read backwards; Spark spreads these lists over the cluster."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.llm.words import slices
from replenish.plans.workspace import Workspace

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
#: How many times as frequent a form is as the words that it stands for.
DOMINANCE = 5
#: Words in one list at most, unless they share a half.
LIST_WORDS = 20_000
#: Words looked up at once.
BLOCK = 4096
#: Twice the power of DOMINANCE that a 64-bit count can hold is below 2 to this power.
DOUBLINGS = 5

LOWER = {c: c + 32 for c in range(65, 91)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in all of ``text``. Only A-Z are
    lower-cased. A null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(LETTERS).findall
        for batch in batches:
            for part in slices(batch):
                n = Counter()
                for text in part.column("text"):
                    n.update(find((text.as_py() or "").translate(LOWER)))
                yield pa.record_batch([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: np.ndarray, half: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions ``(i, j)`` of near words in a sorted array of distinct words, both
    ways round, among words that share their first ``half`` characters."""
    n, width = len(words), words.dtype.itemsize // 4
    chars = np.zeros((n, width + 3), np.uint32)
    chars[:, :width] = words.view(np.uint32).reshape(n, width)
    length = np.char.str_len(words)
    same = chars[1:] == chars[:-1]
    shared = np.append(-1, np.where(same.all(1), width, same.argmin(1)))
    # Where the ranges of words with one prefix begin, for each length of prefix.
    begins = [np.append(np.flatnonzero(shared < depth), n) for depth in range(width + 1)]
    for first in range(0, n, BLOCK):
        query = np.arange(first, min(first + BLOCK, n))
        at = np.searchsorted(begins[half], query, side="right")
        low, high = begins[half][at - 1], begins[half][at]
        # Edits between the range's prefix and the query's first depth - 1, depth and depth + 1 characters.
        row = np.tile(np.array([1, 0, 1], np.int8), (len(query), 1))
        for depth in range(half, width + 1):
            ended = length[low] == depth
            cell = length[query] - depth + 1
            hit = ended & (cell >= 0) & (cell <= 2) & (low != query)
            hit[hit] = row[hit, cell[hit]] == 1
            yield query[hit], low[hit]
            if depth == width:
                break
            low = low + ended
            a, b = np.searchsorted(begins[depth + 1], low), np.searchsorted(begins[depth + 1], high)
            fan = b - a
            parent = np.repeat(np.arange(len(query)), fan)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(fan) - fan, fan) + a[parent]
            low, high = begins[depth + 1][child], begins[depth + 1][child + 1]
            query, old, letter = query[parent], row[parent], chars[low, depth]
            row = np.empty_like(old)
            for k in range(3):
                wrong = chars[query, depth + k - 1] != letter if depth + k else True
                row[:, k] = old[:, k] + wrong
                if k < 2:
                    np.minimum(row[:, k], old[:, k + 1] + 1, out=row[:, k])
                if k:
                    np.minimum(row[:, k], row[:, k - 1] + 1, out=row[:, k])
            alive = row.min(1) <= 1
            query, low, high, row = query[alive], low[alive], high[alive], row[alive]


def _best_near(key: tuple, table: pa.Table) -> pa.Table:
    """The near words of one list: for each word their number and the most frequent one."""
    backwards, shorter = key[0].as_py(), key[1].as_py()
    rows = sorted((w[::-1] if backwards else w, n) for w, n in zip(table["word"].to_pylist(), table["n"].to_pylist()))
    words, n = np.array([w for w, _ in rows]), np.array([n for _, n in rows], np.int64)
    size, half = np.char.str_len(words), shorter // 2
    order = np.argsort(np.array([w[::-1] for w, _ in rows])) if backwards else np.arange(len(rows))
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    heads = np.array([w[::-1][:half] for w, _ in rows])
    count, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for i, j in near_pairs(words, half) if (size == shorter).any() else ():
        # Pairs of two longer words belong to the next list.
        keep = np.minimum(size[i], size[j]) == shorter
        i, j = i[keep], j[keep]
        if backwards:
            # Those that share the first half too were found there.
            keep = heads[i] != heads[j]
            i, j = i[keep], j[keep]
        np.add.at(count, i, 1)
        last = np.lexsort((-rank[j], n[j], i))
        i, j = i[last], j[last]
        top = np.append(i[1:] != i[:-1], True)[: len(i)]
        i, j = i[top], j[top]
        better = (best[i] < 0) | (n[j] > n[best[i]]) | ((n[j] == n[best[i]]) & (rank[j] < rank[best[i]]))
        best[i[better]] = j[better]
    found = np.flatnonzero(count)
    text = [w[::-1] if backwards else w for w, _ in rows]
    return pa.table({
        "word": pa.array([text[i] for i in found], pa.string()),
        "n_near": count[found],
        "near": pa.array([text[i] for i in best[found]], pa.string()),
        "near_n": n[best[found]],
    })


def near_words(vocabulary: DataFrame, lists: int) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each word of ``vocabulary(word, n)`` that has near
    words: their number and the most frequent one; of equals, the first in code-point order.
    ``lists`` is how many lists each length is cut into; words that share a half stay together."""
    size = F.length("word")
    rows = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).where("shorter > 0")
    rows = rows.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    half = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).substr(F.lit(1), F.floor(F.col("shorter") / 2).cast("int"))
    rows = rows.withColumn("list", F.pmod(F.xxhash64(half), F.lit(lists)))
    found = rows.groupBy("backwards", "shorter", "list").applyInArrow(_best_near, "word string, n_near long, near string, near_n long")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first)
    return found.select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.less")).alias("near_n"))


def spelling_groups(docs: DataFrame, work: Workspace, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``text`` with enough letters
    and occurrences. ``form`` and ``form_n`` are null for a word without a near word that is
    at least :data:`DOMINANCE` times as frequent; its root is the word itself.

    Null and empty texts have no words; repeated rows count again; other columns of ``docs``
    don't matter; without words the result is empty."""
    counts = word_counts(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    vocabulary = work.save(counts, "vocabulary")
    lists = 1 + vocabulary.count() // LIST_WORDS
    common = F.col("near_n") >= DOMINANCE * F.col("n")
    forms = work.save(
        vocabulary.join(near_words(vocabulary, lists), "word", "left").select(
            "word",
            F.when(common, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    # Each step multiplies the count, so a few doublings follow the longest possible chain.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for i in range(DOUBLINGS):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = work.save(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{i}")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
