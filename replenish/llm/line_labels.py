"""Judges documents by which of their lines are content.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate. Its features are cheap counts: capitals, symbols, digits, sentence
marks, words, repeats. Neighbouring lines vote for each other, so one odd line in
running text stays content. A document is kept when enough of its text is
content and it passes two plain rules: it has some words, and few of them stand
in passages that it repeats."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import corpus_table
from replenish.llm.words import WHITE_SPACE, Words, counted, distinct, shingles, slices, words_of

SYMBOLS = "#*$%&|<>"
#: Words in the windows that count as repeated passages.
WINDOW = 8
#: Lines that the training sees in one sequence.
RUN = 64

NEW_LINE = np.arange(256) == 0x0A
_CLASSES = np.array(
    [
        [chr(b).isupper() and b < 128 for b in range(256)],
        [b >= 0xC0 or b < 128 and chr(b).isalpha() for b in range(256)],
        [0x30 <= b <= 0x39 for b in range(256)],
        [chr(b) in SYMBOLS for b in range(256)],
        [chr(b) in "!?" for b in range(256)],
        [chr(b) in ".,;:" for b in range(256)],
    ]
)
FEATURES = 9


@dataclass(frozen=True)
class LineLabeller:
    """``weights``: of each feature for content against boilerplate. ``stay``:
    ``stay[i, j]`` is the score of label j after label i (0 boilerplate, 1 content)."""

    weights: np.ndarray
    stay: np.ndarray

    def content(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best labels of all lines (Viterbi decoding); ``bounds[i]:bounds[i + 1]`` are the lines of text i."""
        gain = features @ self.weights
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, ends = bounds[:-1][order], -lengths[order]
        back = np.zeros((len(gain), 2), np.int8)
        best = np.zeros((len(order), 2))
        for t in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(ends, -t))
            if t:
                step = best[:n, :, None] + self.stay
                back[first[:n] + t] = step.argmax(axis=1)
                best[:n] = step.max(axis=1)
            best[:n, 1] += gain[first[:n] + t]
        labels, now = np.zeros(len(gain), bool), best.argmax(axis=1)
        for t in range(int(lengths.max(initial=0)) - 1, -1, -1):
            n = int(np.searchsorted(ends, -t))
            at = first[:n] + t
            labels[at] = now[:n] == 1
            now[:n] = back[at, now[:n]]
        return labels


#: Takes every line for content; used where nothing is labelled.
ALL_CONTENT = LineLabeller(np.eye(FEATURES)[0], np.zeros((2, 2)))


@dataclass(frozen=True)
class QualityRules:
    """``labelled``: documents that the line labeller learns from, at most.
    ``runs``: sequences of lines that it reads of each, at most.
    ``least_words`` and ``most_repeated`` (a percentage of words in passages of
    eight words found twice) are the plain rules; ``least_content`` is the share
    of words that must stand in content lines."""

    labelled: int = 4000
    runs: int = 5
    least_words: int = 20
    most_repeated: int = 30
    least_content: float = 0.5


def line_features(words: Words) -> tuple[np.ndarray, np.ndarray, Words]:
    """Features and word counts of the lines that have words, and these lines."""
    text = pa.Array.from_buffers(pa.large_string(), len(words.offsets) - 1, [None, pa.py_buffer(words.offsets), pa.py_buffer(words.data)])
    lines = words_of(text, NEW_LINE, lower=False)
    begin, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    full = end > begin
    lines = lines._replace(starts=lines.starts[full], ends=lines.ends[full], hashes=lines.hashes[full], bounds=np.concatenate([[0], np.cumsum(full)])[lines.bounds])
    n = (end - begin)[full]
    if not len(n):
        return np.zeros((0, FEATURES)), n, lines
    spans = np.stack([lines.starts, lines.ends], axis=1).ravel()
    upper, letters, digits, symbols, shouts, stops = (np.add.reduceat(np.append(c[words.data], False), spans, dtype=np.int64)[::2] for c in _CLASSES)
    again = np.zeros(len(n))
    for i in np.flatnonzero(np.diff(lines.bounds) > 1):
        own = lines.hashes[lines.bounds[i] : lines.bounds[i + 1]]
        _, first = np.unique(own, return_index=True)
        again[lines.bounds[i] : lines.bounds[i + 1]] = 1
        again[lines.bounds[i] + first] = 0
    few = 1 / (1 + n)
    columns = [np.ones(len(n)), upper / (1 + letters), letters / n / 10, digits / n, symbols / n, shouts / n, stops / n, few, again]
    return np.minimum(np.stack(columns, axis=1), 3), n, lines


def _forward_backward(gain: np.ndarray, mask: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How probable content is for each line, and the expected label pairs, summed."""
    runs, steps = gain.shape
    emit = np.exp(np.stack([np.zeros_like(gain), np.clip(gain, -30, 30)], axis=2)) * mask[:, :, None]
    move = np.exp(stay)
    ahead, after = np.zeros((steps, runs, 2)), np.ones((steps, runs, 2))
    for t in range(steps):
        ahead[t] = emit[:, t] * (ahead[t - 1] @ move if t else 1)
        live = mask[:, t]
        ahead[t, live] /= ahead[t, live].sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        live = mask[:, t + 1]
        after[t, live] = (emit[live, t + 1] * after[t + 1, live]) @ move.T
        after[t, live] /= after[t, live].sum(axis=1, keepdims=True)
    both = ahead * after
    content = np.where(mask, (both[:, :, 1] / np.maximum(both.sum(axis=2), 1e-300)).T, 0)
    pairs = np.zeros((2, 2))
    for t in range(1, steps):
        live = mask[:, t]
        p = ahead[t - 1, live][:, :, None] * move * (emit[live, t] * after[t, live])[:, None, :]
        pairs += (p / p.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return content, pairs


def fit(features: np.ndarray, mask: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineLabeller:
    """Maximises the likelihood of the labels (Adam steps, a small quadratic penalty)."""
    theta = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    inner = mask[:, 1:]
    seen = np.array([[((labels[:, :-1] == i) & (labels[:, 1:] == j) & inner).sum() for j in (0, 1)] for i in (0, 1)])
    for k in range(1, rounds + 1):
        content, pairs = _forward_backward(features @ theta[:FEATURES], mask, theta[FEATURES:].reshape(2, 2))
        slope = np.concatenate([np.einsum("rt,rtf->f", (labels - content) * mask, features), (seen - pairs).ravel()]) / mask.sum() - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.2 * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return LineLabeller(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def learn(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> LineLabeller:
    """Learns from documents with a ``quality`` label (1 good, 0 bad): the lines of
    a good one are content, those of a bad one boilerplate. At most
    ``rules.labelled`` of them and ``rules.runs`` runs of lines of each, chosen by
    checksums, are read, so the same data always gives the same labeller."""
    sample = labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.crc32(F.col("doc_id").cast("string").cast("binary")), "doc_id").limit(rules.labelled)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, _, lines = line_features(words_of(part.column("text")))
                ids, quality = part.column("doc_id").to_pylist(), part.column("quality").to_pylist()
                cuts = []
                for i, own in enumerate(ids):
                    begins = range(lines.bounds[i], lines.bounds[i + 1], RUN)
                    chosen = sorted(range(len(begins)), key=lambda k: (zlib.crc32(f"{own} {k}".encode()), k))[: rules.runs]
                    cuts += [(i, k, begins[k], min(begins[k] + RUN, lines.bounds[i + 1])) for k in chosen]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([ids[i] for i, *_ in cuts], pa.int64()),
                        "run": pa.array([k for _, k, *_ in cuts], pa.int64()),
                        "quality": pa.array([quality[i] for i, *_ in cuts], pa.int32()),
                        "lines": pa.array([features[a:b].tobytes() for *_, a, b in cuts], pa.binary()),
                    }
                )

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
    rows = labelled.mapInArrow(runs, "doc_id long, run long, quality int, lines binary").toArrow().sort_by([("doc_id", "ascending"), ("run", "ascending")])
    if not rows.num_rows:
        return ALL_CONTENT
    features, mask = np.zeros((rows.num_rows, RUN, FEATURES)), np.zeros((rows.num_rows, RUN), bool)
    for i, run in enumerate(rows["lines"]):
        own = np.frombuffer(run.as_buffer()).reshape(-1, FEATURES)
        features[i, : len(own)], mask[i, : len(own)] = own, True
    return fit(features, mask, np.repeat(rows["quality"].to_numpy()[:, None] > 0, RUN, axis=1))


def _repeated(hashes: np.ndarray) -> int:
    """Words in windows that the text has twice or more."""
    if len(hashes) <= WINDOW:
        return 0
    runs = shingles(hashes, WINDOW)
    found, times = counted(runs)
    if len(found) == len(runs):
        return 0
    often = np.flatnonzero(np.isin(runs, found[times > 1]))
    change = np.bincount(often, minlength=len(hashes) + 1) - np.bincount(often + WINDOW, minlength=len(hashes) + 1)
    return int((np.cumsum(change) > 0).sum())


def judged(texts: pa.Array, model: LineLabeller, rules: QualityRules) -> dict[str, pa.Array]:
    """The counts and the verdict for each text."""
    words = words_of(texts, lower=False)
    features, n, lines = line_features(words)
    of_text = lambda at: np.diff(np.searchsorted(at, words.offsets))
    letters = np.flatnonzero(~WHITE_SPACE[words.data] & (words.data & 0xC0 != 0x80))
    n_words, texts_lines = np.diff(words.bounds), list(zip(lines.bounds[:-1], lines.bounds[1:]))
    repeated = np.array([_repeated(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])], np.int64)
    in_content = np.concatenate([[0], np.cumsum(np.where(model.content(features, lines.bounds), n, 0))])
    share = np.diff(in_content[lines.bounds]) / np.maximum(n_words, 1)
    failed = (n_words < rules.least_words) | (100 * repeated > rules.most_repeated * n_words)
    return {
        "n_words": pa.array(n_words),
        "word_chars": pa.array(of_text(letters)),
        "n_symbols": pa.array(of_text(np.flatnonzero(_CLASSES[3][words.data]))),
        "n_dup_lines": pa.array([b - a - len(distinct(lines.hashes[a:b])) for a, b in texts_lines], pa.int64()),
        "n_repeat_words": pa.array(repeated),
        "base_failed": pa.array(failed),
        "kept": pa.array(~failed & (share >= rules.least_content)),
        "content_share": pa.array(share),
    }


def quality_report(docs: DataFrame, model: LineLabeller, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: ``doc_id``, counts, ``base_failed``, ``kept`` and the
    share of its words in content lines. A null or empty text has no words and
    fails. Rows are judged one by one, repeated ones alike."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), **judged(part.column("text"), model, rules)})

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(report, schema)


def good_documents(docs: DataFrame, model: LineLabeller, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(judged(part.column("text"), model, rules)["kept"])

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of all ``documents``, by a model of those in ``labels``."""
    docs = corpus_table(spark, root, "documents", "doc_id", "text")
    return quality_report(docs, learn(docs, corpus_table(spark, root, "labels")))
