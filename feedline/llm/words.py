"""Words of whole texts as 64-bit hashes, computed for a batch at a time with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts stay in the Arrow buffer they arrive in;
no Python string is made per word. Each word's hash is a polynomial over its
bytes taken from running sums, so the cost per byte does not depend on word
length. Long spans can be made up so that such polynomials agree, so those are hashed with BLAKE2.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedline.sources.executor import once_per_process, ship_by_value

ship_by_value(__name__)

#: Bytes of text handled at once (a longer text is handled on its own).
SLICE_BYTES = 4 << 20

#: Spans of at least this many bytes are hashed one by one.
LONG_BYTES = 512

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _power_table(base: int, n: int) -> np.ndarray:
    if n > SLICE_BYTES + 1:
        return _powers(base, n)
    return once_per_process(f"powers of {base}", SLICE_BYTES, lambda: _powers(base, SLICE_BYTES + 1))[:n]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = random_words(256, 7)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


@dataclass
class Words:
    """The words of a batch of texts.

    ``data`` holds the texts' bytes and ``offsets`` where each text begins
    (one more entry than texts). Word ``i`` spans ``data[start[i]:end[i]]``;
    the words of text ``d`` are ``first[d]`` up to ``first[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    space: np.ndarray
    sums: np.ndarray
    fold_case: bool = False

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal spans have equal hashes wherever they stand."""
        back = _power_table(_INVERSE, len(self.data) + 1)
        h = self.sums[end] - self.sums[start]
        h *= back[start]
        h = mix(h + (end - start).astype(np.uint64))
        for i in np.flatnonzero(end - start >= LONG_BYTES):
            span = self.data[start[i]:end[i]].tobytes()
            # On bytes, lower() changes A-Z only.
            h[i] = int.from_bytes(hashlib.blake2b(span.lower() if self.fold_case else span, digest_size=8).digest(), "little")
        return h

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def per_text(self, values: np.ndarray, add=np.add) -> np.ndarray:
        """Combine one value per word into one value per text (0 without words)."""
        return per_group(values, self.first, add)


def per_group(values: np.ndarray, first: np.ndarray, add=np.add) -> np.ndarray:
    """Reduce ``values[first[i]:first[i + 1]]`` to one value per group, 0 for empty groups."""
    shape = (len(first) - 1, *values.shape[1:])
    out = np.zeros(shape, dtype=values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = add.reduceat(values, first[full], axis=0)
    return out


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and where each text begins; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Locate the words of each text; with ``fold_case`` A-Z and a-z hash alike."""
    data, offsets = text_buffers(column)
    n = len(data)
    space = _SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins = ~space
    ends = begins.copy()
    if n:
        begins[1:] &= space[:-1] | edge[1:n]
        ends[:-1] &= space[1:] | edge[1:n]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    codes = (_FOLDED if fold_case else _CODES)[data]
    codes *= _power_table(_BASE, n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), space, sums, fold_case)


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most about ``SLICE_BYTES`` of text each."""
    lengths = np.diff(text_buffers(batch.column(text))[1])
    at = 0
    total = np.concatenate([[0], np.cumsum(lengths)])
    while at < len(lengths):
        to = max(at + 1, int(np.searchsorted(total, total[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and the first of each text's runs."""
    n = len(hashes)
    runs = np.maximum(words.counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    if n < size:
        return np.zeros(0, np.uint64), first
    h = hashes[: n - size + 1].copy()
    for k in range(1, size):
        h *= np.uint64(0x2545F4914F6CDD1D)
        h += hashes[k : n - size + 1 + k]
    inside = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    return mix(h[inside]), first
