"""Removes every stretch of text that occurs more than once in a corpus.

A stretch is a string of so many bytes that also starts at another place, in the
same text or in another. They are found by sorting suffixes: equal strings are
neighbours in sorted order, so what a suffix shares with its neighbours tells how
much of it repeats.

Not every suffix has to be sorted. Of the shorter strings within each stretch, the one
of least hash anchors it, and equal stretches have equal anchors; so one suffix stands
for all the stretches of an anchor, and only anchors that occur twice matter.

Each task sorts its own suffixes into a run, keeps one of each kind, and sends what
lies between two splitters as a front-coded piece: of each suffix only what differs
from the one before it. Whoever merges the pieces knows these shared lengths, and its
tree of losers compares two suffixes only from where they can differ.

Anchors that are too frequent for one task (the edge of a passage that much of the
corpus quotes) send hashes of their single stretches instead, which spread evenly."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import corpus_table
from replenish.llm.words import byte_grams, slices, text_bytes
from replenish.plans.workspace import Workspace

#: Bytes of the shortest stretch that is removed.
SIZE = 200
#: Bytes of text whose anchors are sought at once; the working arrays take some 60 times as much.
SLICE_BYTES = 2 << 20
#: Suffixes that a task sorts at once, and about as many as one merges.
RUN_SUFFIXES = 100_000
#: An anchor with more places than this is not merged by one task.
COMMON = 5_000
#: One anchor in so many, by its hash, helps to choose the splitters, of which there are so many at most.
SPLITTER_SHARE = 16
MAX_SPLITTERS = 1000
#: Leading bytes that decide between which splitters a suffix lies; an anchor has no fewer.
HEAD = 7

PIECE = "part long, shared binary, ends binary, rest binary, turn binary, text binary, start binary, known binary, spans binary"


def _reach(size: int) -> int:
    """In how many places of a stretch its anchor may start."""
    return max(1, size * 7 // 10)


def anchors(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The anchors of all stretches of the texts in ``data``: where the first and the last of an
    anchor's stretches start, where the anchor does, its text and its hash."""
    reach = _reach(size)
    grams = byte_grams(data, size - reach + 1)
    n = len(data) - size + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    # The least hash in a window, and of equals the first: its place fills the lower half.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.append(ranked, np.full(-len(ranked) % reach, np.iinfo(np.uint64).max)).reshape(-1, reach)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    start = np.flatnonzero(np.arange(n) + size <= offsets[text + 1])
    at = at[start]
    new = np.append(True, at[1:] != at[:-1])[: len(at)]
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else first
    return first, last, at[new], text[first], grams[at[new]]


def _extended(a: bytes, b: bytes, shared: int) -> int:
    """How many leading bytes are equal, if ``shared`` are known to be."""
    n = min(len(a), len(b))
    while shared < n:
        x, y = a[shared : min(shared + 64, n)], b[shared : min(shared + 64, n)]
        if x != y:
            unlike = int.from_bytes(x, "big") ^ int.from_bytes(y, "big")
            return shared + len(x) - (unlike.bit_length() + 7) // 8
        shared += len(x)
    return shared


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs of ``(shared, string, ...)``, where ``shared`` counts the leading bytes
    that a string has in common with the one before it in its run, and in the result with the
    one before it there.

    Each contender keeps what it shares with the last string given out. The one that shares
    more is smaller; only between equals are strings compared, from that length on."""
    width = 1
    while width < len(runs):
        width *= 2
    current: list = [next(run, None) for run in runs] + [None] * (width - len(runs))
    shared = [0 if entry else -1 for entry in current]

    def loses(a: int, b: int) -> bool:
        """Whether ``a`` comes after ``b``; the loser then knows what it shares with the winner."""
        if shared[a] != shared[b]:
            return shared[a] < shared[b]
        if shared[a] < 0:
            return True
        x, y = current[a][1], current[b][1]
        k = _extended(x, y, shared[a])
        later = k < len(x) and (k == len(y) or x[k] > y[k])
        shared[a if later else b] = k
        return later

    losers = [0] * width
    winners = [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    best = winners[1]
    while current[best] is not None:
        yield (shared[best], *current[best][1:])
        current[best] = entry = next(runs[best], None)
        shared[best] = entry[0] if entry else -1
        node = (best + width) // 2
        while node:
            if loses(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _piece(part: int, entries: list[tuple], spans: set[tuple]) -> dict:
    """Front-codes sorted ``(string, turn, text, start, known)``; ``spans`` go along as they are."""
    shared, rest, before = [], [], b""
    for string, *_ in entries:
        shared.append(_extended(before, string, 0))
        rest.append(string[shared[-1] :])
        before = string
    _, turn, text, start, known = zip(*entries)
    packed = {"shared": (shared, np.int32), "ends": (np.cumsum([len(r) for r in rest]), np.int64), "turn": (turn, np.int32), "text": (text, np.int64), "start": (start, np.int64), "known": (known, np.int8), "spans": (list(spans), np.int64)}
    return {"part": part, "rest": b"".join(rest)} | {k: np.array(v, t).tobytes() for k, (v, t) in packed.items()}


def _entries(row: dict) -> Iterator[tuple]:
    """The entries of a piece, each with what it shares with the one before."""
    read = lambda name, kind: np.frombuffer(row[name], kind).tolist()
    string, begin = b"", 0
    for shared, end, *more in zip(read("shared", np.int32), read("ends", np.int64), read("turn", np.int32), read("text", np.int64), read("start", np.int64), read("known", np.int8)):
        string = string[:shared] + row["rest"][begin:end]
        begin = end
        yield shared, string, *more


def _sorted_run(entries: list[tuple], splitters: list[int], parts: int, size: int) -> Iterator[dict]:
    """Cuts a run at the splitters, and further by anchor if there are more parts. Of equal
    entries one is sent, and all their stretches repeat."""
    entries.sort()
    slots, core = -(-parts // (len(splitters) + 1)), size - _reach(size) + 1
    def part(entry: tuple) -> int:
        head = int.from_bytes(entry[1][:HEAD], "big")
        if entry[0]:
            return -1 - head % parts
        return bisect_right(splitters, head) * slots + crc32(entry[1][:core]) % slots

    pieces: dict[int, tuple[list, set]] = {}
    for _, same in groupby(entries, lambda e: e[:3]):
        same = list(same)
        kept, spans = pieces.setdefault(part(same[0]), ([], set()))
        kept.append((*same[0][1:], len(same) > 1))
        if len(same) > 1:
            length = size if same[0][0] else len(same[0][1])
            spans.update((text, start, start + length) for *_, text, start in same)
    for to, (kept, spans) in pieces.items():
        yield _piece(to, kept, spans)


def _batches(pieces: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    names = ("shared", "ends", "rest", "turn", "text", "start", "known", "spans")
    schema = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in names)])
    for piece in pieces:
        yield pa.RecordBatch.from_pylist([piece], schema)


def _stretches(members: list[tuple], size: int) -> Iterator[tuple[int, int, int]]:
    """What repeats among suffixes with the same anchor: ``(text, start, end)``."""
    kinds: dict[tuple, list] = {}
    for string, turn, text, start, known in members:
        kinds.setdefault((string, turn), []).append((text, start, known))
    whole = {kind for kind, same in kinds.items() if len(same) > 1 or same[0][2]}
    for string, turn in whole:
        for text, start, known in kinds[string, turn]:
            if not known:
                yield text, start, start + len(string)
    if len(whole) == len(kinds):
        return
    # Suffixes that only partly agree: look up their stretches one by one.
    seen: dict[bytes, tuple | None] = {}
    hits: dict[tuple, list[int]] = {}
    for kind in kinds:
        string = kind[0][kind[1] :] + kind[0][: kind[1]]
        for i in range(len(string) - size + 1):
            stretch = string[i : i + size]
            if stretch in seen:
                hits.setdefault(kind, []).append(i)
                if seen[stretch]:
                    other, j = seen[stretch]
                    hits.setdefault(other, []).append(j)
                    seen[stretch] = None
            else:
                seen[stretch] = (kind, i)
    for kind, places in hits.items():
        if kind not in whole:
            text, start, _ = kinds[kind][0]
            yield text, start + min(places), start + max(places) + size


def repeated_spans(docs: DataFrame, work: Workspace, size: int = SIZE) -> DataFrame:
    """``(id, spans)``: for each text with repeated stretches, by its 64-bit hash, the byte
    ranges that they cover, which may overlap. ``docs`` has the columns ``id`` and ``text``."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                _, _, at, text, core = anchors(data, offsets, size)
                sampled = core % np.uint64(SPLITTER_SHARE) == 0
                head = np.zeros(len(at), np.int64)
                for i in range(HEAD):
                    head = head << 8 | np.where(at + i < len(data), data[np.minimum(at + i, len(data) - 1)], 0)
                columns = [part["id"].take(pa.array(text)), pa.array(core.view(np.int64)), pa.array(head, mask=~sampled)]
                yield pa.record_batch(columns, ["id", "core", "head"])

    found = work.save(docs.select("id", "text").mapInArrow(find_anchors, "id long, core long, head long"), "anchors")
    repeated = found.groupBy("core").agg(F.count("*").alias("n"), F.first("head").alias("head")).where("n > 1")
    repeated = work.save(repeated, "repeated")
    places = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = 1 + places // RUN_SUFFIXES
    shares = min(parts, MAX_SPLITTERS)
    splitters = repeated.agg(F.percentile_approx("head", [i / shares for i in range(1, shares + 1)])).first()[0] or []
    own = found.join(repeated.select("core", (F.col("n") > COMMON).alias("common")), "core")
    own = own.groupBy("id").agg(F.collect_set(F.struct("core", "common")).alias("cores"))
    # All columns stay, so that Spark deals out the texts once for this and for cutting them.
    pieces = docs.join(own, "id")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: list[tuple] = []
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                first, last, at, text, core = anchors(data, offsets, size)
                raw, ids = data.tobytes(), part["id"].to_pylist()
                listed = [{c["core"]: c["common"] for c in cores} for cores in part["cores"].to_pylist()]
                hashes = None
                for a, b, p, t, c in zip(first.tolist(), last.tolist(), at.tolist(), text.tolist(), core.view(np.int64).tolist()):
                    common = listed[t].get(c)
                    begin = int(offsets[t])
                    if common:
                        hashes = byte_grams(data, size) if hashes is None else hashes
                        own = hashes[a : b + 1].astype(">u8").tobytes()
                        entries += [(True, own[8 * i : 8 * i + 8], 0, ids[t], a + i - begin) for i in range(b - a + 1)]
                    elif common is not None:
                        entries.append((False, raw[p : b + size] + raw[a:p], b + size - p, ids[t], a - begin))
                    if len(entries) >= RUN_SUFFIXES:
                        yield from _batches(_sorted_run(entries, splitters, parts, size))
                        entries = []
        yield from _batches(_sorted_run(entries, splitters, parts, size))

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        spans: set[tuple] = set()
        hashed, group = key[0].as_py() < 0, []
        core = 8 if hashed else size - _reach(size) + 1

        def settle() -> None:
            if len(group) < 2:
                return
            if hashed:
                spans.update((text, start, start + size) for _, _, text, start, known in group if not known)
            else:
                spans.update(_stretches(group, size))

        for shared, *entry in merged([_entries(row) for row in rows]):
            if shared < core:
                settle()
                group = []
            group.append(entry)
        settle()
        sent = [np.frombuffer(row["spans"], np.int64) for row in rows]
        text, start, end = np.concatenate([*sent, np.array(list(spans), np.int64).ravel()]).reshape(-1, 3).T
        return pa.table({"id": text, "start": start, "end": end})

    spans = pieces.mapInArrow(sort_suffixes, PIECE).groupBy("part").applyInArrow(merge, "id long, start long, end long")
    return spans.distinct().groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, work: Workspace, size: int = SIZE) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row: the length of its text in UTF-8, the
    byte ranges of its repeated stretches, in order and apart, and the bytes that are left.
    A cut can fall inside a character.

    ``size`` is 20 at least. A null text is empty, and one shorter than ``size`` stays whole.
    Rows with the same text are copies of each other, whatever their ids; other columns of
    ``docs`` don't matter."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                edge = np.zeros(len(data) + 1, np.int64)
                removed = []
                for begin, spans in zip(offsets.tolist(), part["spans"].to_pylist()):
                    apart: list[dict] = []
                    for span in sorted(spans or (), key=lambda s: s["start"]):
                        if apart and span["start"] <= apart[-1]["end"]:
                            apart[-1]["end"] = max(apart[-1]["end"], span["end"])
                        else:
                            apart.append(span)
                    for span in apart:
                        edge[begin + span["start"]] += 1
                        edge[begin + span["end"]] -= 1
                    removed.append(apart)
                keep = np.cumsum(edge[:-1]) == 0
                kept = np.append(0, np.cumsum(keep))[offsets]
                left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[keep])])
                ranges = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.record_batch([part["doc_id"], pa.array(np.diff(offsets)), ranges, left.cast(pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.join(repeated_spans(docs, work, size), "id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many bytes it has and loses, in how many spans, and a checksum of the rest."""
    docs = corpus_table(spark, root, "documents", "doc_id", "text")
    rows = without_repeats(docs, Workspace.new(spark, "repeated_text"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return rows.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
