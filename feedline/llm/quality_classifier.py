"""Text quality by a factorisation machine.

Features are hashed words, structure statistics and sizes of a text. Besides a
weight, each has a short vector; the product of two features' vectors is the
weight of their meeting in one text. The sum over all pairs equals half of the
squared sum less the sum of squares, so scoring is linear in the text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm import features as X
from feedline.llm import words as W
from feedline.sources.executor import SharedValue, ship_by_value

ship_by_value(__name__)

RANK = 8
#: Labelled texts a model is fitted on at most.
SAMPLE_ROWS = 6000
THRESHOLD = 0.7


@dataclass
class Machine:
    """Per word bucket and per shape feature: a weight in column 0, then the vector."""

    words: np.ndarray
    shapes: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, part: pa.Array) -> np.ndarray:
        words = W.find_words(part)
        hashes = words.hashes()
        shapes = X.text_shapes(words, hashes)
        buckets = X.word_buckets(hashes)
        count = np.maximum(words.counts, 1)[:, None]
        total = words.per_text(self.words[buckets]) / count + shapes @ self.shapes
        # A word used several times counts as that many features of equal vector.
        squares = words.per_text((self.words[:, 1:] ** 2).sum(axis=1)[buckets]) / count[:, 0] ** 2
        squares += (shapes**2) @ (self.shapes[:, 1:] ** 2).sum(axis=1)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2

    def probability(self, part: pa.Array) -> np.ndarray:
        return X.sigmoid(self.slope * self.raw(part) + self.offset)


def pair_scores(p: dict[str, np.ndarray], x: np.ndarray, s: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raw scores of texts with word shares ``x``, shapes ``s`` and ``n`` words, and what their gradients need."""
    total = x @ p["words"] + s @ p["shapes"]
    inverse = x / n[:, None]
    squares = inverse @ (p["words"][:, 1:] ** 2).sum(axis=1) + (s**2) @ (p["shapes"][:, 1:] ** 2).sum(axis=1)
    return p["bias"][0] + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total, inverse


def fit(sample: pa.Table, steps: int = 400, batch: int = 256) -> Machine:
    """Fit on four fifths of a described sample and calibrate on the rest.

    Without two kinds of labels every text gets the one label's probability.
    """
    labels = sample.column("label").to_numpy()
    if len(labels) < 10 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Machine(np.zeros((X.BUCKETS, 1 + RANK), np.float32), np.zeros((X.SHAPES, 1 + RANK), np.float32),
                       float(np.log(share / (1 - share))))
    buckets, uses, shapes = (sample.column(c).combine_chunks() for c in ("buckets", "uses", "shapes"))
    first = buckets.offsets.to_numpy()
    bucket, use = buckets.values.to_numpy(), uses.values.to_numpy()
    s = shapes.values.to_numpy().reshape(-1, X.SHAPES)
    n = np.array([max(use[a:b].sum(), 1) for a, b in zip(first, first[1:])], dtype=np.float32)

    def shares(at: np.ndarray) -> np.ndarray:
        """One row per text: the share of its words in each bucket. Rows are made when needed, so memory stays small."""
        x = np.zeros((len(at), X.BUCKETS), np.float32)
        for row, d in enumerate(at):
            x[row, bucket[first[d]:first[d + 1]]] = use[first[d]:first[d + 1]] / n[d]
        return x

    rng = np.random.default_rng(3)
    order = rng.permutation(len(labels))
    taught, rest = order[len(order) // 5:], order[: len(order) // 5]
    p = {"words": rng.normal(0, 0.05, (X.BUCKETS, 1 + RANK)).astype(np.float32),
         "shapes": rng.normal(0, 0.05, (X.SHAPES, 1 + RANK)).astype(np.float32), "bias": np.zeros(1, np.float32)}
    p["words"][:, 0] = 0
    adam = X.Adam(p, 0.05)
    for step in range(steps):
        at = rng.choice(taught, batch)
        xb, sb = shares(at), s[at]
        raw, total, inverse = pair_scores(p, xb, sb, n[at])
        miss = ((X.sigmoid(raw) - labels[at]) / batch).astype(np.float32)
        back = miss[:, None] * np.concatenate([np.ones((batch, 1), np.float32), total[:, 1:]], axis=1)
        grads = {"words": xb.T @ back, "shapes": sb.T @ back, "bias": miss.sum(keepdims=True)}
        grads["words"][:, 1:] -= (inverse.T @ miss)[:, None] * p["words"][:, 1:]
        grads["shapes"][:, 1:] -= ((sb**2).T @ miss)[:, None] * p["shapes"][:, 1:]
        grads["words"] += 1e-5 * p["words"]
        adam.step(grads, 1 - step / steps)
    made = Machine(p["words"], p["shapes"], float(p["bias"][0]))
    raw = np.concatenate([pair_scores(p, shares(at), s[at], n[at])[0] for at in np.array_split(rest, len(rest) // batch + 1)])
    made.slope, made.offset = X.calibrate(raw, labels[rest])
    return made


def _score_batches(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in part.schema.names if c != "text"], pa.array(model.value.probability(part.column("text")))],
                    names=[*[c for c in part.schema.names if c != "text"], "score"])

    return run


def train_machine(docs: DataFrame, labels: DataFrame, learn: Column) -> Machine:
    """Fit a machine on labelled texts; ``learn`` says which rows of ``labels`` may teach."""
    return fit(X.described_sample(docs, labels, "quality", learn, SAMPLE_ROWS))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Probability that a text's quality label is 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``. Rows for
    which ``held_out``, an expression on ``doc_id``, is true teach nothing. Returned per
    row: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7).
    NULL texts are scored as empty ones. Only the text is looked at.
    """
    out = F.coalesce(held_out, F.lit(False))
    model = SharedValue(docs.sparkSession, train_machine(docs, labels, ~out))
    rows = docs.select(F.col("doc_id").cast("long"), out.alias("held_out"), F.col("text").cast("string"))
    return rows.mapInArrow(_score_batches(model), "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _keep_batches(model, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                good = model.value.probability(part.column(text).cast(pa.string())) >= THRESHOLD
                yield part.filter(pa.array(good))

    return run


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose predicted quality is 0; a NULL text is judged as an empty one."""
    model = SharedValue(docs.sparkSession, train_machine(docs, labels, F.lit(True)))
    return docs.mapInArrow(_keep_batches(model, "text"), docs.schema)
