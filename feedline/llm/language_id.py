"""Language of whole texts, with the spans of mixed ones.

Each word gets one score per language from its character n-grams; languages that do
not use the word's script are ruled out first. The best sequence of languages
under a penalty for every switch (Viterbi) then labels the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm import words as W
from feedline.sources.executor import SharedValue, ship_by_value

ship_by_value(__name__)

#: The model is fitted on at most this many texts, shared equally by the languages.
SAMPLE_ROWS = 8000
UNKNOWN = "und"
#: Log-likelihood that a change of language costs.
SWITCH = 12.0
#: A language takes part in a script's words if this share of its own words uses the script.
SCRIPT_SHARE = 0.01
GRAM_BUCKETS = 1 << 16

#: Script of a character by the first byte of its UTF-8 form: 1 Latin, 2 Greek, 3 Cyrillic,
#: 4 Hebrew and Arabic, 5 Indic and South-East Asian, 6 kana, 7 Han, 8 Hangul, 9 others.
_SCRIPT = np.zeros(256, dtype=np.uint8)
for _first, _last, _script in ((0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xCC, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3), (0xD5, 0xDF, 4),
                               (0xE0, 0xE1, 5), (0xE3, 0xE3, 6), (0xE4, 0xE9, 7), (0xEA, 0xED, 8), (0xF0, 0xF4, 9)):
    _SCRIPT[_first:_last + 1] = _script
SCRIPTS = 10
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32
_FOLD[np.r_[33:65, 91:97, 123:127]] = 46  # digits and punctuation are one sign


def _grams(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the 2- and 4-grams that end at each byte, and each word's script."""
    # A word's grams reach back into the white space before it.
    data = np.concatenate([np.full(3, 32, np.uint32), _FOLD[words.data]])
    n = len(words.data)
    two = (data[2:n + 2] << 8) | data[3:]
    four = two | (data[1:n + 1] << 16) | (data[:n] << 24)
    short = (two * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    long = (four * np.uint32(0x9E3779B1)) >> np.uint32(16)
    script = np.zeros(len(words.start), dtype=np.uint8)
    if len(script):
        script = np.maximum.reduceat(_SCRIPT[words.data], words.start)
    return short, long, script


@dataclass
class Model:
    languages: list[str]
    #: log P(bucket | language), one row per language.
    short: np.ndarray
    long: np.ndarray
    #: Which languages may use a script.
    allowed: np.ndarray

    def word_scores(self, words: W.Words) -> np.ndarray:
        """Score of every word (rows) in every language, the best being 0."""
        short, long, script = _grams(words)
        out = np.zeros((len(words.start), len(self.languages)), dtype=np.float32)
        if not len(out):
            return out
        for k in range(len(self.languages)):
            gains = self.short[k][short] + self.long[k][long]
            gains[words.space] = 0
            out[:, k] = np.add.reduceat(gains, words.start)
        out[~self.allowed[script]] -= 50
        # Words without letters say nothing.
        out[script == 0] = 0
        return out - out.max(axis=1, keepdims=True)


def fit(texts: pa.Array, names: list[str]) -> Model:
    """Count each language's n-grams and scripts in sample texts."""
    languages = sorted(set(names))
    short = np.ones((len(languages), GRAM_BUCKETS))
    long = np.ones((len(languages), GRAM_BUCKETS))
    scripts = np.zeros((len(languages), SCRIPTS))
    for k, language in enumerate(languages):
        own = texts.filter(pa.array([x == language for x in names]))
        for part in W.slices(pa.RecordBatch.from_arrays([own], names=["text"])):
            words = W.find_words(part.column(0))
            a, b, c = _grams(words)
            short[k] += np.bincount(a[~words.space], minlength=GRAM_BUCKETS)
            long[k] += np.bincount(b[~words.space], minlength=GRAM_BUCKETS)
            scripts[k] += np.bincount(c, minlength=SCRIPTS)
    allowed = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T
    allowed[~allowed.any(axis=1)] = True
    return Model(languages, np.log(short / short.sum(axis=1, keepdims=True)).astype(np.float32) / 2,
                 np.log(long / long.sum(axis=1, keepdims=True)).astype(np.float32) / 2, allowed)


def label_words(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of every word: the best sequence of each text under the switching penalty.

    A text stays in its best single language if no run of words gains more than half
    the penalty elsewhere; no sequence with switches can then be better. The
    other texts are solved together, one word of each at a time.
    """
    counts = np.diff(first)
    best = W.per_group(scores.astype(np.float64), first).argmax(axis=1)
    labels = np.repeat(best, counts)
    if not len(scores):
        return labels
    of = np.repeat(np.arange(len(counts)), counts)
    own = scores[np.arange(len(scores)), labels]
    mixed = np.zeros(len(counts), dtype=bool)
    for k in range(scores.shape[1]):
        gain = np.cumsum((scores[:, k] - own).astype(np.float64))
        before = gain - (scores[:, k] - own)
        apart = (np.abs(gain).max() + 1) * 2 * of
        run = gain - (np.minimum.accumulate(before - apart) + apart)
        mixed |= np.maximum.reduceat(run, first[:-1][counts > 0]).repeat(1)[np.cumsum(counts > 0) - 1] * (counts > 0) > switch / 2
    texts = np.flatnonzero(mixed)
    texts = texts[np.argsort(-counts[texts], kind="stable")]
    if len(texts):
        _solve(scores, first[texts], counts[texts], switch, labels)
    return labels


def _solve(scores: np.ndarray, begin: np.ndarray, counts: np.ndarray, switch: float, labels: np.ndarray) -> None:
    """Viterbi over texts ordered from the longest to the shortest; writes ``labels``."""
    state = scores[begin].astype(np.float64)
    came = np.zeros(scores.shape, dtype=np.int16)
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), side="right")
    stay = np.arange(scores.shape[1])
    for t in range(1, counts[0]):
        now = state[:active[t]]
        top = now.argmax(axis=1)
        moved = now[np.arange(len(now)), top][:, None] - switch
        came[begin[:active[t]] + t] = np.where(moved > now, top[:, None], stay)
        np.maximum(now, moved, out=now)
        now += scores[begin[:active[t]] + t]
    at = state.argmax(axis=1)
    for t in range(counts[0] - 1, -1, -1):
        rows = begin[:active[t]] + t
        labels[rows] = at[:active[t]]
        at[:active[t]] = came[rows, at[:active[t]]] if t else at[:active[t]]


def _predict(part: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    words = W.find_words(part.column("text"))
    labels = label_words(model.word_scores(words), words.first)
    n, k = len(words), len(model.languages)
    of = np.repeat(np.arange(n), words.counts)
    sizes = np.bincount(of * k + labels, weights=words.end - words.start, minlength=n * k).reshape(n, k)
    total = np.maximum(sizes.sum(axis=1), 1)
    top = sizes.argmax(axis=1)
    known = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
    edges = np.ones(len(labels), dtype=bool)
    edges[1:] = (labels[1:] != labels[:-1]) | (of[1:] != of[:-1])
    at = np.flatnonzero(edges)
    begin = words.start[at] - words.offsets[of[at]]
    stop = words.end[np.append(at[1:], len(labels)) - 1] - words.offsets[of[at]] if len(at) else begin
    spans = pa.StructArray.from_arrays(
        [pa.array(begin.astype(np.int64)), pa.array(stop.astype(np.int64)), pa.array([model.languages[x] for x in labels[at]], pa.string())],
        names=["begin", "end", "lang"])
    places = np.searchsorted(at, words.first).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), part.column("held_out"),
        pa.array([model.languages[x] if y else UNKNOWN for x, y in zip(top, known, strict=True)], pa.string()),
        pa.array(np.where(known, sizes.max(axis=1) / total, 0.0)), pa.ListArray.from_arrays(pa.array(places), spans),
    ], names=["doc_id", "held_out", "lang_pred", "score", "spans"])


def _predict_batches(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                yield _predict(part, model.value)

    return run


def _sample(docs: DataFrame) -> pa.Table:
    """A share of each language's texts, chosen by a hash of the id."""
    taught = docs.where("not held_out and lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in taught.groupBy("lang").count().collect()}
    each = SAMPLE_ROWS / max(len(sizes), 1)
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(each / n)).otherwise(share)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) / float(1 << 30)
    return taught.where(chance < share).select("text", "lang").toArrow()


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predict the language of every text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. The model learns from rows with a ``lang``
    for which ``held_out`` is not true; a prediction looks at the text alone. Returned per
    row: ``doc_id``, ``held_out``, ``lang_pred`` (the language of most of the text, ``und`` for a
    text that is NULL or has no letter), ``score`` (that language's share of the text)
    and ``spans`` (byte ranges in one language). With no language to learn from, every
    text is ``und``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sample = _sample(rows)
    names = sample.column("lang").to_pylist() or [UNKNOWN]
    texts = sample.column("text").combine_chunks() if len(sample) else pa.array([""])
    model = SharedValue(docs.sparkSession, fit(texts, names))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return rows.select("doc_id", "held_out", "text", lettered).mapInArrow(
        _predict_batches(model), "doc_id long, held_out boolean, lang_pred string, score double, "
        "spans array<struct<begin: long, end: long, lang: string>>")
