"""Scores texts with an interpolated modified Kneser-Ney bigram model.

Spark counts the words and word pairs of the training texts. The model is a set
of files in the shared folder: hashes of words and of pairs in sorted arrays, cut
into shards by their leading bits, beside their counts. Scoring tasks map the
arrays into memory and look up a batch of texts shard by shard, so a model larger
than memory still works. Hashes are spread evenly, so a frequent word or pair
never makes a shard large, and every task reports it once with its count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replenish.llm.array_files import mapped_array, write_array
from replenish.llm.tables import corpus_table
from replenish.llm.words import counted, mix, slices, unmix, words_of
from replenish.plans.workspace import Workspace

#: Text bytes for each shard, and word-hash or pair entries that a task gathers before it reports them.
SHARD_BYTES, FLUSH = 16 << 20, 4_000_000
#: Stands for the end of every text; no word has this hash but by chance.
END = mix(np.array([0], np.uint64))[0]

Keys = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Sorted 64-bit keys and their counts, in ``2 ** bits`` files each. ``first[i]``
    is how many keys stand before shard i."""

    uri: str
    bits: int
    first: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each key among all keys, or -1, and its count, or 0."""
        at, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        shard = (keys >> np.uint64(64 - self.bits)).astype(np.uint16 if self.bits <= 16 else np.uint64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=shard[order[:1]])) if len(keys) else []
        for own in np.split(order, cuts):
            if not len(own) or self.first[(i := int(shard[own[0]])) + 1] == self.first[i]:
                continue
            known = mapped_array(f"{self.uri}-{i}.keys", "uint64")
            place = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            hit = known[place] == keys[own]
            at[own[hit]] = place[hit] + self.first[i]
            counts[own[hit]] = mapped_array(f"{self.uri}-{i}.counts", "uint32")[place[hit]]
        return at, counts


@dataclass(frozen=True)
class Discounts:
    """Modified Kneser-Ney discounts of counts one, two, and three or more."""

    of: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray) -> "Discounts":
        """From how many entries occur once, twice, three and four times. Too few
        of them to tell give half the count."""
        n = np.asarray(n, float)
        if not n[:4].all():
            return cls(np.array([0, 0.5, 1.0, 1.5]))
        y = n[0] / (n[0] + 2 * n[1])
        k = np.arange(1, 4)
        return cls(np.concatenate([[0], np.clip(k - (k + 1) * y * n[1:4] / n[:3], 0.1 * k, 0.95 * k)]))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return self.of[np.minimum(counts, 3)]


@dataclass(frozen=True)
class BigramModel:
    """``words`` and ``pairs`` hold counts. For each word id (its position in
    ``words``; one more for the start of a text), files of ``block`` ids hold the
    mass that discounts free after the word and how many words it follows."""

    words: Shards
    pairs: Shards
    tokens: int
    texts: int
    uri: str
    block: int
    discounts: Discounts
    follow_discounts: Discounts
    follow_mass: float

    @property
    def size(self) -> int:
        return int(self.words.first[-1])

    def _by_id(self, name: str, dtype: str, ids: np.ndarray) -> np.ndarray:
        out, block = np.zeros(len(ids)), ids // self.block
        order = np.argsort(block, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            if len(own) and block[own[0]] >= 0:
                out[own] = mapped_array(f"{self.uri}/{name}-{block[own[0]]}", dtype)[ids[own] % self.block]
        return out

    def log10(self, hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its log10 probability and its count in the training texts;
        ``begins`` are the positions of the first tokens of texts."""
        if not self.size:
            return np.zeros(len(hashes)), np.zeros(len(hashes), np.int64)
        ids, counts = self.words.find(hashes)
        before, total = np.roll(ids, 1), np.roll(counts, 1)
        before[begins], total[begins] = self.size, self.texts
        follows = self._by_id("follows", "uint32", ids).astype(np.int64)
        pairs = int(self.pairs.first[-1])
        p = np.maximum(follows - self.follow_discounts(follows), 0) / pairs + self.follow_mass / (self.size + 1)
        both = np.flatnonzero((ids >= 0) & (before >= 0))
        seen = np.zeros(len(ids), np.int64)
        seen[both] = self.pairs.find(pair_keys(before[both], ids[both]))[1]
        known = before >= 0
        freed = self._by_id("freed", "float32", np.where(known, before, -1))
        p[known] = (np.maximum(seen - self.discounts(seen), 0) + freed * p)[known] / total[known]
        return np.log10(p), counts


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by ``END``, and the
    positions where texts begin."""
    words = words_of(batch.column("text"))
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds[:-1] + np.arange(batch.num_rows)


def pair_keys(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Two word ids as one number, scrambled one to one."""
    return mix(before.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64))


def count_keys(texts: DataFrame, keys: Keys, bits: int, uri: str, report: Callable[[int, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Counts what ``keys`` finds in all texts, writes the sorted keys and counts as
    shard files and returns what ``report`` says of each shard."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def cut(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = counted(np.concatenate(held))
        ends = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
        full = np.flatnonzero(np.diff(ends))
        return pa.record_batch(
            {
                "shard": pa.array(full, pa.int64()),
                "keys": pa.array([found[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
                "counts": pa.array([counts[ends[i] : ends[i + 1]].astype(np.uint32).tobytes() for i in full], pa.binary()),
            }
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(keys(part))
                size += len(held[-1])
                if size >= FLUSH:
                    yield cut(held)
                    held, size = [], 0
        if held:
            yield cut(held)

    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]]) for name, kind in (("keys", np.uint64), ("counts", np.uint32)))
        found, counts = counted(found, counts)
        write_array(f"{uri}-{key[0].as_py()}.keys", found)
        write_array(f"{uri}-{key[0].as_py()}.counts", np.minimum(counts, 0xFFFFFFFF).astype(np.uint32))
        return report(key[0].as_py(), found, counts)

    return texts.mapInArrow(gather, "shard long, keys binary, counts binary").groupBy("shard").applyInArrow(merge, schema)


def _summary(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """Entries, their sum, and how many occur one to four times."""
    return {"shard": pa.array([shard]), "entries": pa.array([len(keys)]), "total": pa.array([int(counts.sum())]), "once": pa.array([np.bincount(np.minimum(counts, 5), minlength=6)[1:5]], pa.list_(pa.int64()))}


_SUMMARY = "shard long, entries long, total long, once array<long>"


def _first(rows: list, bits: int) -> np.ndarray:
    sizes = np.zeros(1 << bits, np.int64)
    for r in rows:
        sizes[r.shard] = r.entries
    return np.concatenate([[0], np.cumsum(sizes)])


def train(docs: DataFrame) -> BigramModel:
    """Counts the words and pairs of ``docs.text``; a null text is an empty one."""
    spark, texts = docs.sparkSession, docs.select("text")
    work = Workspace.new(spark, "bigram-model")
    n_texts, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    bits = max(1, int(n_bytes // SHARD_BYTES).bit_length())

    counted_words = count_keys(texts, lambda part: tokens_of(part)[0], bits, work.path("words"), lambda *x: pa.table(_summary(*x)), _SUMMARY).collect()
    words = Shards(work.path("words"), bits, _first(counted_words, bits))
    size = int(words.first[-1])
    if size >= 1 << 32:
        raise ValueError(f"{size} distinct words; a word id has 32 bits")

    def pairs_in(part: pa.RecordBatch) -> np.ndarray:
        hashes, begins = tokens_of(part)
        ids, _ = words.find(hashes)
        before = np.roll(ids, 1)
        before[begins] = size
        return pair_keys(before, ids)

    block = max(1, (1 << 22) >> bits)

    def by_word(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """The summary, and for each block of word ids how many pairs of one, two
        and more occurrences each word begins, and how many pairs it ends."""
        both = unmix(keys)
        begin, end = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        ids, of = counted(np.concatenate([begin << np.uint64(2) | np.minimum(counts, 3).astype(np.uint64), end << np.uint64(2)]))
        edges = np.flatnonzero(np.diff((ids >> np.uint64(2)) // np.uint64(block))) + 1
        parts = [pa.table({**_summary(shard, keys, counts), "block": pa.array([-1]), "ids": pa.array([b""], pa.binary()), "of": pa.array([b""], pa.binary())})]
        cuts = list(zip(np.split(ids, edges), np.split(of.astype(np.uint32), edges)))
        none = pa.nulls(len(cuts), pa.int64())
        parts.append(
            pa.table(
                {
                    "shard": none, "entries": none, "total": none, "once": pa.nulls(len(cuts), pa.list_(pa.int64())),
                    "block": pa.array([int(i[0] >> np.uint64(2)) // block for i, _ in cuts], pa.int64()),
                    "ids": pa.array([((i >> np.uint64(2)) % np.uint64(block) << np.uint64(2) | i & np.uint64(3)).astype(np.uint32).tobytes() for i, _ in cuts], pa.binary()),
                    "of": pa.array([o.tobytes() for _, o in cuts], pa.binary()),
                }
            )
        )
        return pa.concat_tables(parts)

    found = work.save(count_keys(texts, pairs_in, bits, work.path("pairs"), by_word, _SUMMARY + ", block long, ids binary, of binary"), "by-word")
    summary = found.where("block < 0").drop("ids", "of").collect()
    pairs = Shards(work.path("pairs"), bits, _first(summary, bits))
    discounts = Discounts.fit(np.sum([r.once for r in summary], axis=0) if summary else np.zeros(4))

    def by_id(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Writes a block's free mass and follower counts; reports how many words
        follow one, two, three and four others, and how many follow more."""
        table = np.zeros(4 * block, np.int64)
        for ids, of in zip(rows["ids"], rows["of"]):
            table[np.frombuffer(ids.as_buffer(), np.uint32)] += np.frombuffer(of.as_buffer(), np.uint32)
        table = table.reshape(block, 4)
        write_array(f"{by_id_uri}/follows-{key[0].as_py()}", np.minimum(table[:, 0], 0xFFFFFFFF).astype(np.uint32))
        write_array(f"{by_id_uri}/freed-{key[0].as_py()}", (table[:, 1:] @ discounts.of[1:]).astype(np.float32))
        return pa.table({"once": pa.array([np.bincount(np.minimum(table[:, 0], 5), minlength=6)[1:]], pa.list_(pa.int64()))})

    by_id_uri = work.path("by-id")
    once = found.where("block >= 0").select("block", "ids", "of").groupBy("block").applyInArrow(by_id, "once array<long>")
    n = np.array(once.agg(*(F.coalesce(F.sum(F.col("once")[i]), F.lit(0)) for i in range(5))).first())
    follow = Discounts.fit(n[:4])
    mass = float(follow.of[1] * n[0] + follow.of[2] * n[1] + follow.of[3] * n[2:].sum()) / max(1, int(pairs.first[-1]))
    return BigramModel(words, pairs, sum(r.total for r in counted_words), n_texts, by_id_uri, block, discounts, follow, mass)


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """``docs`` without its text and with ``(n_tokens, n_known, train_tokens, base_score, score)`` added.

    A text's tokens are its words, A-Z in lower case, and its end. ``n_known``
    counts those that occur in the training texts. ``score`` is the log10
    probability of the text under the model, ``base_score`` the one under word
    counts plus one. A null text is an empty one. Rows are independent."""
    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    names = [x.split(" ")[0] for x in added.split(", ")]
    kept = docs.drop("text", *names)
    columns = kept.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, begins = tokens_of(part)
                logs, counts = model.log10(hashes, begins)
                base = np.log10((counts + 1) / (model.tokens + model.size + 1))
                sums = [np.diff(np.append(begins, len(hashes))), *(np.add.reduceat(x, begins) for x in ((counts > 0).astype(np.int64), base, logs))]
                rest = [part.column(c) for c in columns]
                yield pa.record_batch([*rest, pa.array(sums[0]), pa.array(sums[1]), pa.array(np.full(len(begins), model.tokens)), pa.array(sums[2]), pa.array(sums[3])], names=[*columns, *names])

    schema = StructType(list(kept.schema))
    for field in added.split(", "):
        schema = schema.add(*field.split(" "))
    return docs.select(*columns, "text").mapInArrow(scored, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """One text in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` scored by a model of those not held out."""
    docs = corpus_table(spark, root, "documents", "doc_id", "text").withColumn("held_out", held_out())
    return score(docs, train(docs.where("NOT held_out")))
