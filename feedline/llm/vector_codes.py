"""Short codes for vectors by product quantisation, in whole numbers only.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in
its position's codebook. Parts and entries are compared through their Walsh-Hadamard
transforms: squared differences of the transforms add up to the squared distance
times the transform's length. In sequency order the slowly changing coefficients come
first and usually hold most of a distance, so most entries are ruled out after a few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sources.executor import ship_by_value
from feedline.sources.files import write_and_read_parquet
from feedline.sources.storage import fresh_dir

ship_by_value(__name__)

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Vector components are counted in units of 1/4096.
SCALE = 4096
#: Coefficients added up before entries are ruled out again.
STEP = 2


def padded_length(length: int) -> int:
    """The smallest power of two that is at least ``length``."""
    return 1 << max(length - 1, 0).bit_length()


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, zero-padded, coefficients by number of sign changes."""
    n = padded_length(x.shape[-1])
    x = np.concatenate([x, np.zeros((*x.shape[:-1], n - x.shape[-1]), dtype=x.dtype)], axis=-1)
    half = 1
    while half < n:
        pairs = x.reshape(*x.shape[:-1], -1, 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(x.shape)
        half *= 2
    # The row with k sign changes is the Gray code of k with its bits reversed.
    bits = n.bit_length() - 1
    order = [int(format(k ^ (k >> 1), f"0{bits}b")[::-1], 2) if bits else 0 for k in range(n)]
    return x[..., order]


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest row of ``entries`` for each row of ``x``, all transformed.

    Of equally near entries the first counts. The full distance to a likely entry bounds the
    search: an entry whose sum exceeds it can't be the nearest.
    """
    n, count = x.shape[1], len(entries)
    sums = ((x[:, None, :STEP] - entries[None, :, :STEP]) ** 2).sum(axis=2)
    bound = ((x - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for at in range(STEP, n, STEP):
        sums = sums + ((x[row, at:at + STEP] - entries[entry, at:at + STEP]) ** 2).sum(axis=1)
        open_ = sums <= bound[row]
        row, entry, sums = row[open_], entry[open_], sums[open_]
    first = np.searchsorted(row, np.arange(len(x)))
    best = np.minimum.reduceat(sums, first) if len(x) else sums
    place = np.where(sums == best[row], entry, count)
    return (np.minimum.reduceat(place, first) if len(x) else place), best // n


def whole_parts(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as whole numbers, cut into ``PARTS`` parts of ``length``; short vectors end in zeros.

    Components are held within the range in which no distance can overflow.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    offsets = vectors.offsets.to_numpy()
    values = np.floor(vectors.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]] * SCALE)
    most = (1 << 28) // padded_length(length)
    size = np.diff(offsets)
    made = np.zeros((len(size), PARTS * length), dtype=np.int64)
    made[np.arange(PARTS * length) < size[:, None]] = np.clip(values, -most, most).astype(np.int64)
    return made.reshape(-1, PARTS, length)


def _count_batches(books: np.ndarray) -> Callable:
    """For each entry, how many parts it is nearest to and their sum by component, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, length = books.shape
        coded = transform(books)
        found = np.zeros((parts, entries, length + 1), dtype=np.int64)
        for batch in batches:
            x = whole_parts(batch.column(0), length)
            y = transform(x)
            for p in range(parts):
                entry, _ = nearest(y[:, p], coded[p])
                np.add.at(found[p, :, 0], entry, 1)
                np.add.at(found[p, :, 1:], entry, x[:, p])
        cell = np.flatnonzero(np.repeat(found[..., 0].ravel() > 0, length + 1))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(found.ravel()[cell])], names=["cell", "total"])

    return run


def _code_batches(books: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, length = books.shape
        coded = transform(books)
        for batch in batches:
            y = transform(whole_parts(batch.column(2), length))
            entry, distance = zip(*[nearest(y[:, p], coded[p]) for p in range(parts)])
            codes = np.stack(entry, axis=1).astype(np.uint8).tobytes().hex()
            codes = [codes[at:at + 2 * parts] for at in range(0, len(codes), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(np.sum(distance, axis=0, dtype=np.int64))],
                names=["vec_id", "label", "code", "error"])

    return run


def learn_codebooks(vectors: DataFrame, length: int, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, started from the vectors with the smallest ids.

    ``vectors`` has ``vec_id`` and ``embedding``. Each round assigns all parts and moves every used entry to
    the rounded-down mean of its parts. Only sums per entry reach the driver.
    """
    start = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES)
    books = whole_parts(start.select("embedding").toArrow().column(0).combine_chunks(), length).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_count_batches(books), "cell long, total long").groupBy("cell").agg(
            F.sum("total").alias("total")).toArrow()
        found = np.zeros(books.size // length * (length + 1), dtype=np.int64)
        found[sums.column("cell").to_numpy()] = sums.column("total").to_numpy()
        found = found.reshape(*books.shape[:2], length + 1)
        used = found[..., 0] > 0
        books[used] = found[used][:, 1:] // found[used][:, :1]
    return books


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Code every vector by its parts' nearest codebook entries.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Rows whose vector is NULL or holds a NULL or non-finite
    component are dropped. Returned: ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distance to
    the coded vector, in squared units of 1/4096), ``label_error`` (total of the label, NULLs together) and
    ``codebooks_sha256``. Vectors shorter than the longest are filled up with zeros, as are lengths that 8 does not
    divide. Components far beyond those of embeddings (8192 with parts of 5 to 8) count as that bound. Fewer than 16 vectors give
    as many entries; repeated ids start in the order of their vectors. No vectors give no rows.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where(finite)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    books = learn_codebooks(rows, max(-(-longest // PARTS), 1))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = write_and_read_parquet(rows.mapInArrow(_code_batches(books), "vec_id long, label long, code string, error long"),
                                   fresh_dir(vectors.sparkSession, "vector-codes"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
