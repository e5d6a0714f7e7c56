"""Quality rules on whole texts: fixed limits on counts, then a learnt n-gram rule.

The learnt rule is a logistic regression on hashed words and character 4-grams,
calibrated to probabilities and held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm import features as X
from feedline.llm import words as W
from feedline.sources.executor import SharedValue, ship_by_value

ship_by_value(__name__)

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: A text whose probability of being good is lower goes.
THRESHOLD = 0.5
#: Labelled texts the regression is fitted on at most.
SAMPLE_ROWS = 6000
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass
class Rule:
    words: np.ndarray
    grams: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, words: W.Words, hashes: np.ndarray) -> np.ndarray:
        grams, first = X.gram_buckets(words)
        return (self.bias + words.per_text(self.words[X.word_buckets(hashes)]) / np.maximum(words.counts, 1)
                + W.per_group(self.grams[grams], first) / np.maximum(np.diff(first), 1))

    def probability(self, words: W.Words, hashes: np.ndarray) -> np.ndarray:
        return X.sigmoid(self.slope * self.raw(words, hashes) + self.offset)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 400, batch: int = 256) -> Rule:
    """Fit on four fifths of the sample, calibrate on the rest; one kind of label alone gives a constant."""
    if len(labels) < 10 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Rule(np.zeros(X.BUCKETS), np.zeros(X.BUCKETS), float(np.log(share / (1 - share))))
    # Half precision and one part at a time: the sample's features must fit in the driver.
    x = np.zeros((len(labels), 2 * X.BUCKETS), np.float16)
    for at, part in X.parts(texts):
        words = W.find_words(part)
        X.fill_shares(x[at, :X.BUCKETS], X.word_buckets(words.hashes()), words.first)
        X.fill_shares(x[at, X.BUCKETS:], *X.gram_buckets(words))
    rng = np.random.default_rng(4)
    order = rng.permutation(len(labels))
    taught, rest = order[len(order) // 5:], order[: len(order) // 5]
    p = {"w": np.zeros(2 * X.BUCKETS, np.float32), "bias": np.zeros(1, np.float32)}
    adam = X.Adam(p, 1.0)
    for step in range(steps):
        at = rng.choice(taught, batch)
        xb = x[at].astype(np.float32)
        miss = ((X.sigmoid(xb @ p["w"] + p["bias"][0]) - labels[at]) / batch).astype(np.float32)
        adam.step({"w": miss @ xb + 1e-6 * p["w"], "bias": miss.sum(keepdims=True)}, 1 - step / steps)
    made = Rule(p["w"][: X.BUCKETS].astype(np.float64), p["w"][X.BUCKETS:].astype(np.float64), float(p["bias"][0]))
    words = (W.find_words(part) for _, part in X.parts(texts))
    raw = np.concatenate([made.raw(w, w.hashes()) for w in words])[rest]
    made.slope, made.offset = X.calibrate(raw, labels[rest])
    return made


def repeated_words(words: W.Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words inside a window of five that the text holds twice or more."""
    runs, first = W.windows(words, hashes, REPEAT_WINDOW)
    out = np.zeros(len(words), dtype=np.int64)
    for d in range(len(words)):
        own = runs[first[d]:first[d + 1]]
        line = np.sort(own)
        twice = line[1:][line[1:] == line[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(own, twice))
            out[d] = np.minimum(np.diff(at, append=at[-1] + REPEAT_WINDOW), REPEAT_WINDOW).sum()
    return out


def repeated_lines(column: pa.Array) -> list[int]:
    """Per text, the lines with a word that equal an earlier line."""
    out = []
    for text in column.to_pylist():
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        out.append(len(lines) - len(set(lines)))
    return out


def _judge(part: pa.RecordBatch, rule: Rule) -> pa.RecordBatch:
    words = W.find_words(part.column("text"))
    hashes = words.hashes()
    count = words.counts
    starts = ((words.data & 0xC0) != 0x80) & ~words.space
    repeats = repeated_words(words, hashes)
    failed = (count < FEWEST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * count)
    good = rule.probability(words, hashes)
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), pa.array(count), pa.array(W.per_group(starts.astype(np.int64), words.offsets)),
        pa.array(W.per_group(_SYMBOLS[words.data].astype(np.int64), words.offsets)),
        pa.array(repeated_lines(part.column("text")), pa.int64()), pa.array(repeats), pa.array(failed),
        pa.array(~failed & (good >= THRESHOLD)), pa.array(good),
    ], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"])


def _judge_batches(rule) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                yield _judge(part, rule.value)

    return run


def judge_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what the fixed rules look at and give each text's verdict.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``. Returned
    per row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``score``. A NULL or empty text has
    no words and fails.
    """
    sample = X.labelled_sample(docs, labels, "quality", F.lit(True), SAMPLE_ROWS)
    rule = SharedValue(docs.sparkSession, fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy()))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _judge_batches(rule), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, score double")
