"""Hashed features of whole texts for the quality models, and samples to fit them on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm import words as W
from feedline.sources.executor import ship_by_value

ship_by_value(__name__)

#: Hash buckets for words and for character 4-grams.
BUCKETS = 4096
GRAM = 4

#: Byte classes: 0 other, 1 small letter, 2 capital, 3 digit, 4 markup symbol, 5 ! or ?,
#: 6 other punctuation, 7 line feed, 8 other white space, 9 first byte of a non-ASCII character.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[list(b"#*$%&|<>@^~=+\\{}[]_")] = 4
_CLASS[list(b"!?")], _CLASS[list(b".,;:'\"()-/`")] = 5, 6
_CLASS[10], _CLASS[[9, 11, 12, 13, 32]], _CLASS[192:] = 7, 8, 9
SHAPES = 10 + 4


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def gram_buckets(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every run of four bytes inside one text, and the first of each text's runs."""
    n = len(words.data)
    if n < GRAM:
        return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
    data = words.data.astype(np.uint32)
    code = data[: n - 3] | (data[1 : n - 2] << 8) | (data[2 : n - 1] << 16) | (data[3:] << 24)
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(32 - 12)
    inside = np.ones(len(code), dtype=bool)
    for back in range(1, GRAM):
        cut = words.offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(code))]] = False
    runs = np.maximum(np.diff(words.offsets) - GRAM + 1, 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    return code[inside].astype(np.int64) if len(code) != first[-1] else code.astype(np.int64), first


def text_shapes(words: W.Words, hashes: np.ndarray) -> np.ndarray:
    """Structure and size of each text: shares of byte classes, word length, repeats, log sizes."""
    n = len(words)
    size = np.diff(words.offsets)
    of = np.repeat(np.arange(n) * 10, size)
    of += _CLASS[words.data]
    shares = np.bincount(of, minlength=10 * n).reshape(n, 10) / np.maximum(size, 1)[:, None]
    count = words.counts
    again = np.zeros(len(hashes), dtype=np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][count > 0]] = 0
    some = np.maximum(count, 1)
    more = np.stack([words.per_text(again) / some, (size / some).clip(0, 30) / 10, np.log1p(count) / 5, np.log1p(size) / 5], axis=1)
    return np.concatenate([shares * 3, more], axis=1).astype(np.float32)


def fill_shares(out: np.ndarray, buckets: np.ndarray, first: np.ndarray) -> None:
    """Write one row per text: the share of its features in each bucket (for fitting on a sample)."""
    for d in range(len(first) - 1):
        part = buckets[first[d]:first[d + 1]]
        out[d] = np.bincount(part, minlength=BUCKETS) / max(len(part), 1)


def parts(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Cut ``texts`` into slices of bounded size, each with its place."""
    at = 0
    for batch in W.slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
        yield slice(at, at + len(batch)), batch.column(0)
        at += len(batch)


def _sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts ``(text, label)``, the same ones on every run.

    Ids are taken in the order of their hash, so the sample has the labels' own
    proportions. Of repeated ids one row is used.
    """
    ids = (labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max(F.col(label)).cast("double").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumnRenamed("doc_id", "id"))
    # ``ids`` holds at most ``rows`` rows of two numbers.
    found = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string")).join(F.broadcast(ids), "id")
    return found.dropDuplicates(["id"]).orderBy("id").select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> pa.Table:
    """The sampled texts themselves (see :func:`_sample`)."""
    return _sample(docs, labels, label, learn, rows).toArrow()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch):
            words = W.find_words(part.column("text"))
            hashes = words.hashes()
            text_of = np.repeat(np.arange(len(words)), words.counts)
            cell, uses = np.unique(text_of * BUCKETS + word_buckets(hashes), return_counts=True)
            first = pa.array(np.searchsorted(cell, np.arange(len(words) + 1) * BUCKETS), pa.int32())
            shapes = text_shapes(words, hashes)
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.ListArray.from_arrays(first, pa.array(cell % BUCKETS, pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(uses, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * SHAPES, pa.int32()), pa.array(shapes.ravel()))],
                names=["label", "buckets", "uses", "shapes"])


def described_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> pa.Table:
    """The features of :func:`labelled_sample`, found where the texts are: only counts reach the driver.

    Columns: ``label``, the ``buckets`` of a text's words with the ``uses`` of each, and its ``shapes``. A text has at
    most ``BUCKETS`` of them, however long it is.
    """
    sample = _sample(docs, labels, label, learn, rows)
    return sample.mapInArrow(_describe, "label double, buckets array<int>, uses array<int>, shapes array<float>").toArrow()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities, by Newton's method.

    Labels are pulled in slightly, so separable scores keep a finite slope.
    """
    good = label.sum()
    target = np.where(label > 0.5, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x = np.stack([raw, np.ones_like(raw)], axis=1).astype(np.float64)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (w - [1, 0]))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


class Adam:
    """Step sizes per weight for gradient descent on numpy arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: dict[str, np.ndarray], scale: float = 1.0) -> None:
        self.steps += 1
        for k, g in grads.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.01 * (g * g - self.second[k])
            self.weights[k] -= self.rate * scale * (self.first[k] / (1 - 0.9**self.steps)) / (
                np.sqrt(self.second[k] / (1 - 0.99**self.steps)) + 1e-8)
