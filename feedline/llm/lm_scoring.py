"""Language-model scores of whole texts.

The model is log-bilinear: a context's vector is a linear function of the
vectors of the two classes before it, and its products with all class vectors,
normalised, give the next class's probability. Frequent words are classes of
their own; all other words share hashed classes, inside which a word's
probability is its smoothed share of the class. The number of classes grows with
the words counted. The weights are learnt by noise-contrastive estimation from every
token of the training part: each task learns from the texts it reads, and the
tasks' weights are averaged, class by class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm import words as W
from feedline.sources.executor import SharedValue, ship_by_value
from feedline.sources.storage import materialize

ship_by_value(__name__)

#: Length of the learnt vectors.
WIDTH = 24
#: Tokens and noise classes of one learning step.
STEP_TOKENS, STEP_NOISE = 2048, 64
RATE = 0.05
#: Counts of this many frequent words travel to every task; the others' counts are joined.
HEAD_WORDS = 1 << 18
#: Distinct words a task holds before it hands their counts on.
HELD_WORDS = 1 << 21


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of all texts a task reads."""
    keys, counts, held = [], [], 0
    texts = 0

    def flush() -> pa.RecordBatch:
        k, c = _sum_by_key(np.concatenate(keys), np.concatenate(counts))
        return pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(c)], names=["word", "n"])

    for batch in batches:
        for part in W.slices(batch):
            texts += len(part)
            k, c = np.unique(W.find_words(part.column("text"), fold_case=True).hashes(), return_counts=True)
            keys.append(k)
            counts.append(c.astype(np.int64))
            held += len(k)
            if held > HELD_WORDS:
                yield flush()
                keys, counts, held = [], [], 0
    keys.append(np.array([END], dtype=np.uint64))
    counts.append(np.array([texts], dtype=np.int64))
    yield flush()


#: The token that ends every text.
END = 0


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word hash occurs, and how many texts end."""
    return (docs.select(F.col("text").cast("string")).mapInArrow(_count_batches, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"))


@dataclass
class Classes:
    """Class 0 is the text boundary; then come ``own`` frequent words, then ``shared`` groups of all others."""

    own: int
    shared: int

    @property
    def total(self) -> int:
        return 1 + self.own + self.shared

    def of_shared(self, hashes: np.ndarray) -> np.ndarray:
        return (1 + self.own + (hashes % np.uint64(self.shared)).astype(np.int64)).astype(np.int32)


def classes_for(distinct: int) -> Classes:
    """Classes for so many distinct words.

    The tables over pairs of classes then grow a little slower than the words do.
    """
    own = 400 + int(2 * distinct**0.4)
    return Classes(own, own // 3)


@dataclass
class Head:
    """Frequent words: hashes in ascending order, their counts and their classes."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    layout: Classes

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        return at, self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)


def _head(counts: DataFrame, layout: Classes) -> Head:
    top = counts.where(f"word <> {END}").orderBy(F.desc("n"), "word").limit(max(HEAD_WORDS, layout.own)).toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    classes = layout.of_shared(words)
    classes[:layout.own] = 1 + np.arange(len(classes[:layout.own]))
    order = np.argsort(words)
    return Head(words[order], top.column("n").to_numpy()[order], classes[order], layout)


def _class_runs(part: pa.RecordBatch, head: Head):
    """Word hashes with their place in ``head``, and for every token the two classes before it and its own."""
    words = W.find_words(part.column("text"), fold_case=True)
    hashes = words.hashes()
    at, known = head.find(hashes)
    classes = head.layout.of_shared(hashes)
    classes[known] = head.classes[at[known]]
    # Each text: two boundary classes, its words, and the boundary that ends it.
    counts = words.counts
    begin = words.first[:-1] + 3 * np.arange(len(counts))
    line = np.zeros(len(hashes) + 3 * len(counts), dtype=np.int64)
    line[np.arange(len(hashes)) + np.repeat(begin + 2 - words.first[:-1], counts)] = classes
    token = np.ones(len(line), dtype=bool)
    token[begin] = token[begin + 1] = False
    token = np.flatnonzero(token)
    return words, hashes, at, known, (line[token - 2], line[token - 1], line[token])


@dataclass
class Weights:
    """One row per class: its vectors as the class before, as the one before that and as the next, and its bias."""

    rows: np.ndarray

    @property
    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return self.rows[:, :WIDTH], self.rows[:, WIDTH:2 * WIDTH], self.rows[:, 2 * WIDTH:3 * WIDTH], self.rows[:, -1]


def first_weights(share: np.ndarray) -> Weights:
    """Weights that know only how frequent each class is."""
    rows = np.random.default_rng(5).normal(0, 0.1, (len(share), 3 * WIDTH + 1)).astype(np.float32)
    rows[:, -1] = np.log(share)
    return Weights(rows)


class Learner:
    """Noise-contrastive learning: tell each token's class from classes drawn by their frequency."""

    def __init__(self, weights: Weights, share: np.ndarray):
        self.weights = Weights(weights.rows.copy())
        self.squares = np.full_like(weights.rows, 1e-6)
        self.noise_log = np.log(share * STEP_NOISE).astype(np.float32)
        self.noise_ends = np.cumsum(share)
        self.seen = np.zeros(len(share))
        self.rng = np.random.default_rng(5)

    def learn(self, two: np.ndarray, one: np.ndarray, true: np.ndarray) -> None:
        """Learn once from every token, in random order."""
        self.seen += np.bincount(true, minlength=len(self.seen))
        order = self.rng.permutation(len(true))
        for at in range(0, len(order), STEP_TOKENS):
            take = order[at:at + STEP_TOKENS]
            self._step(two[take], one[take], true[take])

    def _step(self, two: np.ndarray, one: np.ndarray, true: np.ndarray) -> None:
        near, far, out, bias = self.weights.parts
        false = np.minimum(np.searchsorted(self.noise_ends, self.rng.random(STEP_NOISE)), len(bias) - 1)
        context, goal, noise = near[one] + far[two], out[true], out[false]
        missed = -1 / (1 + np.exp((context * goal).sum(axis=1) + bias[true] - self.noise_log[true]))
        fooled = 1 / (1 + np.exp(self.noise_log[false] - bias[false] - context @ noise.T))
        back = missed[:, None] * goal + fooled @ noise
        grad = np.concatenate([
            self._sum(one, back), self._sum(two, back),
            self._sum(np.concatenate([true, false]), np.concatenate([missed[:, None] * context, fooled.T @ context])),
            self._sum(np.concatenate([true, false]), np.concatenate([missed, fooled.sum(axis=0)])[:, None]),
        ], axis=1) / np.float32(len(true))
        self.squares += grad * grad
        self.weights.rows -= RATE * grad / np.sqrt(self.squares)

    def _sum(self, classes: np.ndarray, values: np.ndarray) -> np.ndarray:
        n, width = len(self.seen), values.shape[1]
        cells = (classes[:, None] * width + np.arange(width)).ravel()
        return np.bincount(cells, weights=values.ravel(), minlength=n * width).reshape(n, width).astype(np.float32)


def _learn_batches(sent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, weights, share = sent.value
        learner = Learner(weights, share)
        for batch in batches:
            for part in W.slices(batch):
                learner.learn(*_class_runs(part, head)[-1])
        seen = np.flatnonzero(learner.seen)
        n = learner.seen[seen]
        sums = np.ascontiguousarray((learner.weights.rows[seen] * n[:, None]).T)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n), *map(pa.array, sums)],
                                         names=["class", "n", *(f"w{k}" for k in range(len(sums)))])

    return run


def train(taught: DataFrame, head: Head, share: np.ndarray) -> Weights:
    """Learn from all texts; a class's weights are the mean over the tasks, by how often each saw it."""
    weights = first_weights(share)
    names = [f"w{k}" for k in range(weights.rows.shape[1])]
    schema = ", ".join(["class long", "n double", *(f"{k} double" for k in names)])
    sent = taught.sparkSession.sparkContext.broadcast((head, weights, share))
    learnt = (taught.select("text").mapInArrow(_learn_batches(sent), schema).groupBy("class")
              .agg(*((F.sum(k) / F.sum("n")).alias(k) for k in names)).toArrow())
    weights.rows[learnt.column("class").to_numpy()] = np.stack([learnt.column(k).to_numpy() for k in names], axis=1)
    return weights


@dataclass
class NextClass:
    """log10 probabilities of the next class, as a sum over pairs of classes.

    A context's vector is a sum, so the normaliser of all contexts is one product of two matrices.
    """

    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    def log(self, two: np.ndarray, one: np.ndarray, true: np.ndarray) -> np.ndarray:
        return self.near[one, true] + self.far[two, true] - self.norm[two, one]


def next_class(weights: Weights) -> NextClass:
    near, far, out, bias = weights.parts
    near, far = near @ out.T + bias, far @ out.T
    near -= near.max(axis=1, keepdims=True)
    far -= far.max(axis=1, keepdims=True)
    norm = np.log(np.maximum(np.exp(far) @ np.exp(near).T, np.float32(1e-37)))
    return NextClass(*(x / np.float32(np.log(10)) for x in (near, far, norm)))


@dataclass
class Model:
    head: Head
    next: NextClass
    #: log10 of the smoothed word total of each class.
    log_class: np.ndarray


def _score_batches(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                yield _score(part, model.value)

    return run


def _score(part: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    words, hashes, at, known, (two, one, classes) = _class_runs(part, model.head)
    own = model.head.layout.own
    tokens = np.concatenate([[0], np.cumsum(words.counts + 1)])
    nexts = W.per_group(model.next.log(two, one, classes).astype(np.float64), tokens)
    inner = W.per_group(np.where(classes > own, model.log_class[classes], 0.0), tokens)
    head_log = np.zeros(len(hashes))
    head_log[known] = np.log10(model.head.counts[at[known]] + 1.0)
    shared = np.zeros(len(hashes), dtype=bool)
    shared[known] = model.head.classes[at[known]] > own
    rare = np.flatnonzero(~known)
    places = np.searchsorted(rare, words.first)
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), part.column("held_out"), pa.array(np.diff(tokens)), pa.array(words.per_text(known.astype(np.int64))),
        pa.array(words.per_text(head_log)), pa.array(nexts - inner + words.per_text(np.where(shared, head_log, 0.0))),
        pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(hashes[rare].view(np.int64))),
    ], names=["doc_id", "held_out", "n_tokens", "head_known", "head_log", "model_log", "rare"])


def score_texts(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """Score each text with a unigram baseline and with the log-bilinear model.

    ``docs`` needs ``doc_id`` and ``text``; rows for which ``held_out`` is true teach
    nothing. A text's tokens are its words, A-Z lower-cased, and one end. Returned per
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``, both log10
    probabilities of the text. NULL texts count as empty: their end is scored. With
    nothing to learn from, every word is unseen.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spark = docs.sparkSession
    taught = docs.where("not held_out")
    counts = materialize(count_words(taught))
    total, distinct, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    layout = classes_for(distinct)
    head = _head(counts, layout)
    own = head.classes <= layout.own
    # A word's hash is an unsigned number; its shared class is the remainder.
    group = F.pmod(F.conv(F.hex("word"), 16, 10).cast("decimal(20,0)"), F.lit(layout.shared)).cast("int")
    listed = spark.createDataFrame(pa.table({"word": head.words[own].view(np.int64)}))
    sizes = np.zeros((layout.shared, 2))
    for k, n, kinds in (counts.where(f"word <> {END}").join(F.broadcast(listed), "word", "left_anti").groupBy(group)
                        .agg(F.sum("n"), F.count("*")).collect()):
        sizes[k] = n, kinds
    log_class = np.zeros(layout.total)
    log_class[1 + layout.own:] = np.log10(sizes.sum(axis=1) + 1)
    share = np.ones(layout.total)
    share[0] += ends
    share[head.classes[own]] += head.counts[own]
    share[1 + layout.own:] += sizes[:, 0]
    weights = train(taught, head, share / share.sum())
    model = SharedValue(spark, Model(head, next_class(weights), log_class))

    scored = materialize(docs.mapInArrow(
        _score_batches(model), "doc_id long, held_out boolean, n_tokens long, head_known long, head_log double, "
        "model_log double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    tail = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("tail_known"), F.sum(F.log10(F.col("n") + 1)).alias("tail_log")))
    smooth = float(np.log10(total + distinct + 1))
    known, log = F.coalesce("tail_known", F.lit(0)), F.coalesce("tail_log", F.lit(0.0))
    return scored.drop("rare").join(tail, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("head_known") + known + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_log") + log + F.lit(float(np.log10(ends + 1))) - F.col("n_tokens") * F.lit(smooth)).alias("base_score"),
        (F.col("model_log") + log).alias("score"))
