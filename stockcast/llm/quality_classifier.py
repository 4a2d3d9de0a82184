"""Quality classifier: random-indexing word vectors, pooled, under a small network.

Every word owns a sparse random index vector; its word vector is the sum of the index
vectors of its neighbours over the whole corpus. Words share a fixed number of slots by
hash, so the table of vectors has one size whatever the corpus. A document is the mean of
its words' vectors and the mean product of neighbouring ones, which shows repetition. A
two-layer network, trained on a bounded sample of labelled documents, scores it, and a
temperature fitted on a part of the sample kept out of training makes the scores
probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .memory import Memory

#: Letters and digits are words, and so are runs of other signs.
TOKEN = re.compile(r"\w+|[^\w\s]+")

SLOTS, WIDTH = 8192, 32
SLICES = 64  # of the table of vectors, while its parts are summed
CHUNK = 100_000  # tokens worked on at once

#: Labelled documents to learn from, at most.
SAMPLE = 20_000


def _slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % SLOTS


def _chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of the words of some texts in a row, and how many each text has. A text is
    never divided between chunks."""
    slots = Memory(_slot)
    for batch in batches:
        found, sizes, held = [], [], 0
        for text in batch.column(column):
            words = TOKEN.findall(text.as_py() or "")
            found.append(np.fromiter(map(slots.__getitem__, words), np.int32, len(words)))
            sizes.append(len(words))
            held += len(words)
            if held >= CHUNK:
                yield np.concatenate(found), np.array(sizes)
                found, sizes, held = [], [], 0
        if sizes:
            yield np.concatenate(found), np.array(sizes)


def word_vectors(docs: DataFrame, text: str = "text", seed: int = 7) -> np.ndarray:
    """The table of word vectors of a corpus: ``SLOTS`` rows of length 1 (or 0 if unseen).

    Each task sums its partition's table; the tables are added up slice by slice."""
    random = np.random.default_rng(seed)
    places = random.integers(0, WIDTH, (2, SLOTS))
    signs = random.choice([-1.0, 1.0], (2, SLOTS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS * WIDTH)
        for slots, sizes in _chunks(batches, text):
            inner = np.ones(max(0, len(slots) - 1), bool)  # not across two texts
            edges = np.cumsum(sizes)[:-1]
            inner[edges[(edges > 0) & (edges < len(slots))] - 1] = False
            left, right = slots[:-1][inner], slots[1:][inner]
            for word, other in ((left, right), (right, left)):
                for place, sign in zip(places, signs, strict=True):
                    table += np.bincount(word * WIDTH + place[other], sign[other], SLOTS * WIDTH)
        parts = table.astype(np.int64).reshape(SLICES, -1)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "sums": pa.array(parts.tolist(), pa.list_(pa.int64()))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[k] = total.get(k, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(total), pa.int32()), "sums": pa.array([v.tolist() for v in total.values()], pa.list_(pa.int64()))})

    kind = "slice int, sums array<long>"
    parts = docs.select(text).mapInArrow(count, kind).repartition(SLICES, "slice").mapInArrow(add, kind)
    table = np.zeros((SLICES, SLOTS * WIDTH // SLICES))
    for row in parts.collect():  # SLOTS * WIDTH numbers in all
        table[row["slice"]] += row["sums"]
    table = table.reshape(SLOTS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(table: np.ndarray, slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``2 * WIDTH`` numbers per text; zeros for texts without words."""
    out = np.zeros((len(sizes), 2 * WIDTH), np.float32)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        vectors = table[slots]
        out[full, :WIDTH] = np.add.reduceat(vectors, starts)
        vectors[:-1] *= vectors[1:]
        vectors[starts + sizes[full] - 1] = 0
        out[full, WIDTH:] = np.add.reduceat(vectors, starts)
        out[full] /= sizes[full, None]
    return out


class Model(NamedTuple):
    table: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_logits(self.layers, (features - self.mean) / self.scale)[0] / self.temperature, -30, 30)))


def _logits(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden @ w2 + b2, hidden


def train(table: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3, seed: int = 7) -> Model:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest.

    Without rows every score is one half."""
    width = x.shape[1]
    random = np.random.default_rng(seed)
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
    if not len(x):
        return Model(table, mean, scale, (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 1.0)
    x = (x - mean) / scale
    layers = [random.normal(0, np.sqrt(2 / width), (width, hidden)), np.zeros(hidden), random.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    order = random.permutation(len(x))
    kept, fit = order[: len(x) // 5], order[len(x) // 5 :]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 128)):
            z, h = _logits(layers, x[rows])
            slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(slope, layers[2]) * (h > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), h.T @ slope + 1e-4 * layers[2], slope.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    temperature = 1.0
    if len(kept):
        z = _logits(layers, x[kept])[0]
        grid = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, np.where(y[kept] == 1, -z, z) / t).mean() for t in grid]
        temperature = float(grid[int(np.argmin(loss))])
    return Model(table, mean, scale, tuple(layers), temperature)


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Model:
    """Learn from ``labels`` (``doc_id`` and a 0/1 column) of documents in ``docs``.

    Word vectors come from all of ``docs``. The network sees at most ``sample`` labelled
    documents, those of smallest id hash. Null labels and texts are left out."""
    table = word_vectors(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(sample)  # bounds what is broadcast
    marked = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate([pooled(shared.value, *c) for c in _chunks(iter([batch]), "text")] or [np.zeros((0, 2 * WIDTH), np.float32)])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "label": batch.column("label"), "features": pa.array(list(rows), pa.list_(pa.float32()))}
            )

    kind = f"doc_id {marked.schema['doc_id'].dataType.simpleString()}, label double, features array<float>"
    rows = marked.mapInArrow(run, kind).orderBy(F.xxhash64("doc_id"), "label", "features").limit(sample).toPandas()
    x = np.array(rows["features"].tolist(), np.float64).reshape(-1, 2 * WIDTH)
    return train(table, x, rows["label"].to_numpy())


def score_texts(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row. Null and empty texts are
    scored as texts without words; repeated rows get equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(pooled(shared.value.table, *c)) for c in _chunks(iter([batch]), text)]
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score])

    return source.mapInArrow(run, StructType([*source.schema, StructField(score, DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are kept for judging the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    model = fit_classifier(docs, labels.where(~held_out(F.col("doc_id"))), "quality")
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
