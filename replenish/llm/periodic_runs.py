"""Finds stretches of a text that repeat one phrase over and over.

A run is a stretch of words with a smallest period: words one period apart are
equal, and no neighbouring word extends it. Every run holds a Lyndon word, one
that is smaller than all of its own suffixes, as long as its period; and where that
word starts, no longer Lyndon word does, under the order of words or the opposite
one. So the longest Lyndon words at each position, found by grouping suffixes as
the first phase of Baier's suffix sorter does, name all candidates, and comparing
the text with itself one period on shows how far each reaches.

Only stretches whose three-word phrases all recur in the text can hold a run, so
the grouping skips the rest. Words are compared by 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replenish.llm.words import Words, mix, shingles, slices, words_of

#: A run has this many words and repeats its period this often, at least.
MIN_WORDS = 6
MIN_PERIODS = 4
#: A run has so many copies of each of its phrases of so many words.
PHRASE = 3
PHRASE_COPIES = 3

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by the Lyndon word known to start there, one symbol at
    first. From the highest group down, each member lengthens the word of the nearest
    lower suffix before it, which moves up into a group of its own kind."""
    n = len(symbols)
    members: list[list[int]] = []
    group, length = [0] * n, [1] * n
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        by_symbol.setdefault(symbol, []).append(i)
    for g, symbol in enumerate(sorted(by_symbol)):
        members.append(by_symbol[symbol])
        for i in by_symbol[symbol]:
            group[i] = g
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    # The nearest position before each that may still be lower; itself until its group is done.
    lower = list(range(n))
    g = len(members) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        for i in own:
            lower[i] = i - 1
        times: dict[int, int] = {}
        for i in own:
            j = i
            while j >= 0 and lower[j] != j:
                k = lower[j]
                if k >= 0:
                    lower[j] = lower[k]
                j = k
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        if times:
            word, moves = length[own[0]], {}
            for j, m in times.items():
                length[j] += m * word
                moves.setdefault((m, group[j]), []).append(j)
            for (_, old), moved in sorted(moves.items(), reverse=True):
                new, up = len(members), above[old]
                members.append(moved)
                below.append(old)
                above.append(up)
                above[old], below[up] = new, new
                for j in moved:
                    group[j] = new
        g = below[g]
    return length


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading symbols of both are equal."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        unlike = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if unlike.any():
            return at + int(unlike.argmax())
        at, step = at + step, 2 * step
    return n


def runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, by start and period."""
    found = set()
    # A complement turns the order round.
    for keys in (symbols, ~symbols):
        length = np.array(lyndon_lengths(keys.tolist()))
        at = np.arange(len(symbols))
        again = at + length < len(at)
        again[again] = length[(at + length)[again]] == length[again]
        reached: dict[int, int] = {}
        for i in np.flatnonzero(again).tolist():
            period = int(length[i])
            # Runs of one period overlap by less than it.
            if i + period <= reached.get(period, 0):
                continue
            after = _common(symbols[i:], symbols[i + period :])
            before = _common(symbols[:i][::-1], symbols[: i + period][::-1])
            reached[period] = i + period + after
            if before + after + period >= max(MIN_WORDS, MIN_PERIODS * period):
                found.add((i - before, before + after + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: Words) -> Iterator[tuple[int, int, int]]:
    """``(text, first word, last word + 1)`` of the stretches that can hold a run."""
    n = len(words.hashes)
    if n < MIN_WORDS:
        return
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    phrases = mix(shingles(words.hashes, PHRASE) + mix(text[: n - PHRASE + 1].astype(np.uint64)))
    order = np.argsort(phrases)
    ordered = phrases[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    copies = np.diff(np.append(first, len(ordered)))
    often = np.zeros(n + 1, bool)
    often[order] = np.repeat(copies >= PHRASE_COPIES, copies)
    often[: n - PHRASE + 1] &= text[: n - PHRASE + 1] == text[PHRASE - 1 :]
    edges = np.flatnonzero(np.diff(often, prepend=False))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start + PHRASE - 1 >= MIN_WORDS:
            yield int(text[start]), start, end + PHRASE - 1


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    taken = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    # Between two words of a text there is a separator, whose place the blank takes.
    blanks = ends[:-1][text[1:] == text[:-1]]
    data = words.data.copy()
    data[blanks], taken[blanks] = 0x20, True
    offsets = np.append(0, np.cumsum(taken, dtype=np.int64))[words.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row: the runs of its words by start
    and period, and its text without what repeats: of each run only one period stays.

    Words stand between ASCII white space and are joined by single blanks in ``collapsed``.
    A null or empty text has no words, no runs and an empty ``collapsed``. Repeated rows and
    null ids are kept as they are; other columns of ``docs`` don't matter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), lower=False)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                keep = np.ones(len(words.hashes), bool)
                for text, start, end in _stretches(words):
                    offset = start - int(words.bounds[text])
                    for at, length, period in runs(words.hashes[start:end]):
                        found[text].append({"start": offset + at, "length": length, "period": period})
                        keep[start + at + period : start + at + length] = False
                columns = [part.column("doc_id"), np.diff(words.bounds), pa.array(found, pa.list_(RUN)), _joined(words, keep)]
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words long, runs array<{run}>, collapsed string")
