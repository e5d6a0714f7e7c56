"""Vector codes against product quantisation by plain loops."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from feedline.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, error string"


def by_brute_force(rows):
    kept = sorted(((i, label, [math.floor(4096 * x) for x in v]) for i, v, label, *_ in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[0])
    n = len(kept[0][2]) // 8
    books = [[v[p * n:p * n + n] for _, _, v in kept[:16]] for p in range(8)]

    def near(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(v[p * n:p * n + n], entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(6):
        for p in range(8):
            groups = {}
            for _, _, v in kept:
                groups.setdefault(near(v, p)[1], []).append(v[p * n:p * n + n])
            for k, parts in groups.items():
                books[p][k] = [sum(c) // len(parts) for c in zip(*parts)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [(i, label, [near(v, p) for p in range(8)]) for i, label, v in kept]
    totals = Counter()
    for _, label, parts in found:
        totals[label] += sum(d for d, _ in parts)
    return [(i, "".join(f"{k:02x}" for _, k in parts), sum(d for d, _ in parts), totals[label], digest) for i, label, parts in found]


@pytest.mark.parametrize("width, count", [(64, 90), (24, 60), (8, 40), (40, 5)])
def test_codes_match_brute_force(spark, width, count):
    rng = np.random.default_rng(width)
    rows = [(i, (rng.integers(-3, 4, width) / 4).tolist(), None if i % 4 == 0 else i % 3, "x", "y") for i in range(count)]
    rows[3:5] = [(3, None, 1, "", ""), (4, [None] + [0.5] * (width - 1), 1, "", "")]
    rows += [(count, [float("nan")] * width, 0, "", ""), (count + 1, [float("-inf")] * width, 0, "", ""), (count + 2, rows[0][1], None, "", "")]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()
    assert sorted(map(tuple, got)) == sorted(by_brute_force(rows))


def test_transform_keeps_distances_and_orders_by_sign_changes():
    basis = vector_codes.transform(np.eye(8, dtype=np.int64))
    assert (basis @ basis.T == 8 * np.eye(8)).all()
    assert [int((np.diff(column) != 0).sum()) for column in basis.T] == list(range(8))


def test_odd_vectors(spark):
    """Uneven lengths are filled up, huge components are held within bounds, repeated ids are all coded."""
    rows = [(None, [1e30] * 9, None, "", ""), (1, [-1e30], 2, "", ""), (1, [], 2, "", ""), (1, [0.25] * 9, None, "", "")]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert [r.error for r in got] == [0] * 4 and len({r.code for r in got}) == 4


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "", "")]])
def test_no_vectors(spark, rows):
    assert vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS)).collect() == []
