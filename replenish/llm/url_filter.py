"""Judges urls by many wildcard rules at once.

Every rule is a glob over the canonical url, which is its host in lower case
followed by its path. All globs are packed side by side into the bits of a few
machine words, and one Shift-And step per character moves all of them on, for a
whole batch of urls together. The cost depends on the bits of all rules
divided by 64, not on how many rules there are or match."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import corpus_table
from replenish.llm.words import text_bytes


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls that match ``glob``: ``*`` stands for any characters but
    a slash, ``**`` for any at all, everything else for itself."""

    verdict: str
    glob: str


def site(verdict: str, host: str, path: str) -> tuple[Rule, Rule]:
    """Rules for all paths that begin with ``path`` on a host and on its subdomains."""
    return Rule(verdict, f"{host}{path}**"), Rule(verdict, f"*.{host}{path}**")


#: Sites to take or to leave out: verdict, host, start of the path.
SITES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: For all other urls: pages of advertising, sign-in and shop baskets are left out.
PAGES = tuple(Rule("block", g) for g in ("ads.**", "*.ads.**", "adserver.**", "**/login**", "**/signin**", "**/cart/**", "**/checkout/**", "**/wp-admin/**"))


class Automaton:
    """The globs as bit masks. Each glob has a bit for its start and one for each
    literal byte; a bit is set while the text read so far matches up to there."""

    def __init__(self, globs: Sequence[str]):
        moves, loops, starts, ends = [], [], [], []
        for glob in globs:
            starts.append(len(moves))
            moves.append(None)
            loops.append("")
            stars, data = 0, glob.encode()
            for byte in data:
                if byte == ord("*"):
                    stars += 1
                    loops[-1] = "any" if stars > 1 or loops[-1] == "any" else "but a slash"
                else:
                    stars = 0
                    moves.append(byte)
                    loops.append("")
            ends.append(len(moves) - 1)
        self.width = max(1, -(-len(moves) // 64))
        byte = np.arange(256)[:, None]
        own = np.array([-1 if m is None else m for m in moves], np.int64)[None, :]
        kind = np.array(loops)[None, :]
        self.move = self._packed(byte == own)
        self.loop = self._packed((kind == "any") | (kind == "but a slash") & (byte != ord("/")))
        self.start = self._packed(np.isin(np.arange(len(moves)), starts)[None, :])[0]
        self.ends = np.array(ends, np.int64)

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.width * 64), bool)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (row) matches each glob (column) as a whole."""
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        first, ends = offsets[:-1][order], -lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(ends, -t))
            byte, now = data[first[:n] + t], state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = shifted & self.move[byte] | now & self.loop[byte]
        hit = np.zeros((len(order), len(self.ends)), bool)
        hit[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1) > 0
        return hit


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judged_urls(pages: DataFrame, sites: Sequence[tuple[str, str, str]] = SITES, rules: Sequence[Rule] = PAGES, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    The longest entry of ``sites`` that fits decides and is named in ``rule``
    (host and path together). Where none fits, ``rule`` is null and the longest
    matching one of ``rules`` decides, else ``default``. Of equally long ones the
    first wins. A null url or one without ``://`` has an empty host and path. Rows
    are judged one by one, repeated ones alike."""
    own = [r for s in sites for r in site(*s)]
    names = [h + p for _, h, p in sites for _ in range(2)]
    everything = [*own, *rules]
    # A site's entry outranks every page rule; then length decides, then order.
    rank = [(i < len(own), len(names[i]) if i < len(own) else len(r.glob), -i) for i, r in enumerate(everything)]
    order = sorted(range(len(everything)), key=rank.__getitem__, reverse=True)
    automaton = Automaton([everything[i].glob for i in order])
    verdicts = pa.array([everything[i].verdict for i in order] + [default])
    labels = pa.array([names[i] if i < len(own) else None for i in order] + [None], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                urls = pc.binary_join_element_wise(part.column("host").cast(pa.large_string()), part.column("path").cast(pa.large_string()), pa.scalar("", pa.large_string()))
                hit = np.column_stack([automaton.matches(urls), np.ones(len(urls), bool)]).argmax(axis=1)
                yield pa.record_batch([*part.columns, labels.take(pa.array(hit)), verdicts.take(pa.array(hit))], names=["page_id", "host", "path", "rule", "verdict"])

    columns = pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return columns.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the url of every one of ``pages``."""
    return judged_urls(corpus_table(spark, root, "pages", "page_id", "url"))
