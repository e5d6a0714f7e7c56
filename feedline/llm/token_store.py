"""Token ids of a collection in compressed files that can be searched in place.

Documents are cut into shards by ranges of their id. A shard file holds wavelet
matrices of bounded length: one bit-plane for each bit of a token id, in which the
tokens are ordered by the bits above. With a directory of running bit counts, a
plane leads from a token's place to its place in the next plane, which gives any token,
the number of times an id occurs before a place, and where it occurs, without
unpacking the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm import ragged
from feedline.llm import words as W
from feedline.sources.executor import once_per_process, ship_by_value

ship_by_value(__name__)

#: Tokens in one matrix, but for a longer document.
MATRIX_TOKENS = 1 << 17
#: Bits between two entries of a plane's directory of running counts.
STEP = 512
#: Distinct pieces of text whose tokens a worker remembers.
REMEMBERED = 2 << 20


@dataclass
class WaveletMatrix:
    """``planes`` are packed bits, highest bit first; ``ranks`` count the ones before every STEP bits."""

    length: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        for level in range(bits - 1, -1, -1):
            bit = ids & ids.dtype.type(1 << level) != 0
            ones = ids.compress(bit)
            ids = np.concatenate([ids.compress(~bit), ones])
            planes.append(np.packbits(bit))
            zeros.append(len(ids) - len(ones))
            ranks.append(_directory(planes[-1]))
        return cls(len(ids), planes, ranks, zeros)

    def _ones(self, level: int, at: int) -> int:
        """Ones before place ``at`` of a plane."""
        block = at // STEP
        part = self.planes[level][block * STEP // 8:(at + 7) // 8]
        return int(self.ranks[level][block]) + int(np.unpackbits(part, count=at - block * STEP).sum()) if at % STEP else int(
            self.ranks[level][block])

    def access(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit = plane[at >> 3] >> (7 - (at & 7)) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | int(bit)
        return token

    def _narrow(self, token: int, at: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``at`` lie after the last plane."""
        low = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, low), self._ones(level, at)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, at = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, at = low - a, at - b
        return low, at

    def count(self, token: int, at: int | None = None) -> int:
        """How often a token occurs before a place (in all, without one)."""
        low, high = self._narrow(token, self.length if at is None else at)
        return high - low

    def locate(self, token: int, nth: int) -> int:
        """Place of the ``nth`` occurrence of a token, from 0."""
        low, high = self._narrow(token, self.length)
        if not 0 <= nth < high - low:
            raise IndexError(nth)
        at = low + nth
        for level in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[level]
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, one: bool, nth: int) -> int:
        """Place of the ``nth`` one (or zero) of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * STEP - ranks
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * STEP // 8:(block + 1) * STEP // 8])
        return block * STEP + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def read(self) -> np.ndarray:
        """All tokens in order: each plane's parting is undone, from the last to the first."""
        ids = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:self.zeros[level]]
            above[bit] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids

    def to_bytes(self) -> bytes:
        head = np.array([self.length, len(self.planes), *self.zeros], dtype="<u4")
        return b"".join([head.tobytes(), *[p.tobytes() for p in self.planes], *[r.astype("<u4").tobytes() for r in self.ranks]])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, bits = np.frombuffer(data, dtype="<u4", count=2).tolist()
        zeros = np.frombuffer(data, dtype="<u4", count=bits, offset=8).tolist()
        at, size, steps = 8 + 4 * bits, (length + 7) // 8, (length + STEP - 1) // STEP + 1
        planes = [np.frombuffer(data, dtype=np.uint8, count=size, offset=at + k * size) for k in range(bits)]
        at += bits * size
        return cls(length, planes, [np.frombuffer(data, dtype="<u4", count=steps, offset=at + 4 * k * steps) for k in range(bits)], zeros)


def _directory(plane: np.ndarray) -> np.ndarray:
    ones = np.bitwise_count(plane)
    sums = np.add.reduceat(ones, np.arange(0, len(ones), STEP // 8), dtype=np.int64) if len(ones) else np.zeros(0, np.int64)
    return np.concatenate([[0], np.cumsum(sums)])


class PieceEncoder:
    """Encodes whole texts with the ``tokenizers`` library, each distinct piece of text once.

    A byte-level tokenizer always begins a new word at a space before a visible
    character, so texts can be cut there. A piece is not cut off before ``<``, where a
    special token may begin, nor before characters that may be other white space. A new
    word also begins at punctuation after an ASCII letter.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self.dtype = np.uint16 if self.bits <= 16 else np.uint32
        self.store = ragged.Store(REMEMBERED, self.dtype)
        self.cuts = np.ones(256, dtype=bool)
        self.cuts[:33] = False
        self.cuts[[0x3C, 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
        self.letters, self.signs = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
        self.letters[[*range(65, 91), *range(97, 123)]] = True
        self.signs[list(b".,;:!?#$%&*)")] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and where each text's begin."""
        words = W.find_words(texts)
        data, n = words.data, len(words.data)
        begins = np.zeros(n + 1, dtype=bool)
        if n:
            begins[:n - 1] = (data[:-1] == 32) & self.cuts[data[1:]]
            begins[1:n] |= self.letters[data[:-1]] & self.signs[data[1:]]
        begins[words.offsets] = True
        begins[n] = False
        start = np.flatnonzero(begins)
        end = np.append(start[1:], n)

        def make(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([x for ids in found for x in ids], dtype=self.dtype), np.array([len(x) for x in found], dtype=np.int64)

        ids, sizes = self.store.lookup(words.span_hashes(start, end), make)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, ends[np.searchsorted(start, words.offsets)]


def _shard_batches(definition, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        encoder = once_per_process("piece encoder", text, lambda: PieceEncoder(text))
        held, docs, counts, size, before = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), encoder.bits)
            return pa.RecordBatch.from_arrays([
                pa.array([before], pa.int64()), pa.array([size]), pa.array([docs], pa.list_(pa.int64())),
                pa.array([np.concatenate(counts)], pa.list_(pa.int64())), pa.array([matrix.to_bytes()], pa.binary()),
            ], names=["before", "tokens", "doc_ids", "doc_tokens", "matrix"])

        for batch in batches:
            for part in W.slices(batch):
                ids, first = encoder.encode(part.column("text"))
                held.append(np.insert(ids, first[1:], end_id))
                docs += part.column("doc_id").to_pylist()
                counts.append(np.diff(first) + 1)
                size += len(held[-1])
                if size >= MATRIX_TOKENS:
                    yield flush()
                    held, docs, counts, size, before = [], [], [], 0, before + size
        if held:
            yield flush()

    return run


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode every text and write the shard files, in ascending order of ``doc_id``, to ``path``.

    ``definition`` is the content of a byte-level tokenizer's JSON file; ``end_id`` is
    added to every document. NULL texts count as empty. Each file is a Parquet file
    of a few wavelet matrices with their documents' ids and lengths.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_shard_batches(sent, end_id), "before long, tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary")
     .withColumn("shard", F.spark_partition_id())
     .write.option("compression", "zstd").parquet(path))


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids = WaveletMatrix.from_bytes(batch.column("matrix")[row].as_py()).read().astype("<u4").tobytes()
            sizes = batch.column("doc_tokens")[row].values.to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_ids")[row].values, pa.array(batch.column("before")[row].as_py() + ends - sizes), pa.array(sizes),
                pa.array(sums, pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def _matrices(spark: SparkSession, path: str) -> DataFrame:
    """The stored matrices, each with the number of ids ``before`` it in the whole collection."""
    stored = spark.read.parquet(path)
    # One row per shard file.
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("tokens").alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("shard_before"))
    return stored.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("shard_before")).alias("before"), "doc_ids", "doc_tokens", "matrix")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Unpack the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    return _matrices(spark, path).mapInArrow(_read_batches, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _search(spark: SparkSession, path: str, answer: Callable[[WaveletMatrix, int, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Rows that ``answer`` finds in each stored matrix, given its place in the collection and its documents' ids and ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                matrix = WaveletMatrix.from_bytes(batch.column("matrix")[row].as_py())
                ends = np.cumsum(batch.column("doc_tokens")[row].values.to_numpy())
                yield pa.RecordBatch.from_pydict(answer(matrix, batch.column("before")[row].as_py(), batch.column("doc_ids")[row].values, ends))

    return _matrices(spark, path).mapInArrow(run, schema)


def tokens_at(spark: SparkSession, path: str, places: list[int]) -> DataFrame:
    """The token at each of a few places of the collection, as ``place`` and ``token``; nothing is unpacked."""

    def answer(matrix: WaveletMatrix, before: int, ids: pa.Array, ends: np.ndarray) -> dict:
        here = [p for p in places if before <= p < before + matrix.length]
        return {"place": pa.array(here, pa.int64()), "token": pa.array([matrix.access(p - before) for p in here], pa.int64())}

    return _search(spark, path, answer, "place long, token long")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of a few token ids occurs in the collection, as ``token`` and ``uses``."""

    def answer(matrix: WaveletMatrix, before: int, ids: pa.Array, ends: np.ndarray) -> dict:
        return {"token": pa.array(tokens, pa.int64()), "uses": pa.array([matrix.count(t) for t in tokens], pa.int64())}

    return _search(spark, path, answer, "token long, uses long").groupBy("token").agg(F.sum("uses").alias("uses"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token id: ``doc_id`` and its ``position`` among the document's ids, from 0."""

    def answer(matrix: WaveletMatrix, before: int, ids: pa.Array, ends: np.ndarray) -> dict:
        at = np.array([matrix.locate(token, k) for k in range(matrix.count(token))], dtype=np.int64)
        doc = np.searchsorted(ends, at, side="right")
        return {"doc_id": ids.take(pa.array(doc)), "position": pa.array(at - np.append(0, ends)[doc])}

    return _search(spark, path, answer, "doc_id long, position long")
