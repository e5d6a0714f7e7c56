"""Near-duplicate documents by min-max hashing.

Every document's set of word shingles is hashed under a number of
permutations. Both the smallest and the largest value under each permutation
are kept: each agrees between two documents with the probability of their
Jaccard similarity, so one evaluation yields two signature values. Bands of
signature values name the candidates; every link is then confirmed on the
documents' full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm import words as W
from feedline.llm.components import connected_components
from feedline.sources.executor import ship_by_value
from feedline.sources.files import write_and_read_parquet
from feedline.sources.storage import fresh_dir, materialize

ship_by_value(__name__)

PERMUTATIONS = 114
#: Most signature values in a band.
BAND_ROWS = 6
#: Two documents at the wanted similarity share no band this often at most.
MISSED = 1e-5
#: Members of one band bucket compared with each other in one go.
BLOCK = 1024
#: Shingles that the members of one block hold together, about.
BLOCK_SHINGLES = 2_000_000

_SHUFFLED = np.argsort(W.random_words(2 * PERMUTATIONS, 31))
_XOR = (W.random_words(PERMUTATIONS, 11) >> np.uint64(32)).astype(np.uint32)[:, None]
_ODD = (W.random_words(PERMUTATIONS, 13) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_PART = 1 << 15  # shingles hashed at once


def band_rows(percent: int) -> int:
    """Signature values in a band: the lower the similarity, the fewer, so that links are still found."""
    for rows in range(BAND_ROWS, 0, -1):
        if (1 - (percent / 100) ** rows) ** (2 * PERMUTATIONS // rows) <= MISSED:
            return rows
    raise ValueError(f"signatures of {2 * PERMUTATIONS} values cannot find a similarity of {percent} %")


def least_agreement(percent: int) -> float:
    """A pair whose signatures agree less is not looked at further.

    It is over four standard deviations below the agreement expected at the wanted similarity.
    """
    return percent / 100 - 0.3 * (percent / 100 * (1 - percent / 100)) ** 0.5


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle."""
    words = W.find_words(column, fold_case=True)
    hashes = words.hashes()
    runs, first = W.windows(words, hashes, size)
    counts = words.counts
    out = []
    for d in range(len(words)):
        if 0 < counts[d] < size:
            h = np.uint64(counts[d])
            for x in hashes[words.first[d]:words.first[d + 1]]:
                h = W.mix(np.array([h ^ x]))[0]
            out.append(np.array([h], dtype=np.uint64))
        else:
            out.append(np.unique(runs[first[d]:first[d + 1]]))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the set under each permutation, in banding order."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _PART):
        x = short[None, at:at + _PART] ^ _XOR
        x *= _ODD
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        np.minimum(low, x.min(axis=1), out=low)
        np.maximum(high, x.max(axis=1), out=high)
    return np.concatenate([low, high])[_SHUFFLED]


def _sketch_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                yield _sketch(part, size)

    return run


def _sketch(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    sets = shingle_sets(batch.column("text"), size)
    signatures = np.array([signature(s) for s in sets], dtype=np.uint32).reshape(len(sets), 2 * PERMUTATIONS)
    full = np.array([len(s) for s in sets], dtype=np.int64)
    same = np.array([[W.mix(s ^ np.uint64(c)).sum(dtype=np.uint64) for c in (1, 2)] for s in sets],
                    dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), pa.array(full), pa.array(same[:, 0]), pa.array(same[:, 1]),
        pa.array([r.tobytes() for r in signatures.astype(np.uint8)], type=pa.binary()),
    ], names=["doc_id", "n_shingles", "set_a", "set_b", "low_bits"])


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: set size, a 128-bit name of the whole set, one byte per signature value."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _sketch_batches(shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, low_bits binary")


def _confirm_batches(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text_a"):
                left = shingle_sets(part.column("text_a"), size)
                right = shingle_sets(part.column("text_b"), size)
                linked = []
                for x, y in zip(left, right, strict=True):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored texts ``(id, text)`` of the documents in ``ids``."""
    text = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return materialize(text.join(ids.distinct(), "id", "left_semi"))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(_confirm_batches(size, percent), "a long, b long"))


def _agreeing(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Whether rows of one-byte signature values agree in at least the share ``least``."""
    share = (x == y).mean(axis=-1)
    return (share - 1 / 256) / (1 - 1 / 256) >= least


def _likely_batches(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, 2 * PERMUTATIONS)
                    for c in ("bits_a", "bits_b"))
            yield batch.select(["a", "b"]).filter(pa.array(_agreeing(x, y, least), pa.bool_()))

    return run


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Drop pairs that set sizes or signatures already rule out."""
    side = nodes.select("id", "n_shingles", "low_bits")
    joined = (pairs.join(side.toDF("a", "n_a", "bits_a"), "a").join(side.toDF("b", "n_b", "bits_b"), "b")
              .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    return joined.select("a", "b", "bits_a", "bits_b").mapInArrow(
        _likely_batches(least_agreement(percent)), "a long, b long")


def _nearest_in_block(percent: int):
    """Pair each member of one block with the most similar one of the other that is in another component.

    Members of the other block that could be similar to any come back paired with themselves.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows.side != 1], rows[rows.side != 0]
        a, b = [], []
        if len(left) and len(right):
            bits = np.frombuffer(b"".join(right.detail), dtype=np.uint8).reshape(len(right), -1)
            n, ids, comps = (right[c].to_numpy() for c in ("n_shingles", "id", "component_id"))
            met = np.zeros(len(right), dtype=bool)
            for x in left.itertuples():
                near = (comps != x.component_id) & (np.minimum(n, x.n_shingles) * 100
                                                    >= np.maximum(n, x.n_shingles) * percent)
                near = np.flatnonzero(near)
                own = np.frombuffer(x.detail, dtype=np.uint8)
                near = near[_agreeing(bits[near], own, least_agreement(percent))]
                if len(near):
                    a.append(x.id)
                    b.append(ids[near[(bits[near] == own).sum(axis=1).argmax()]])
                    met[near] = True
            a += ids[met].tolist()
            b += ids[met].tolist()
        return pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})

    return run


def _links_in_block(percent: int):
    """Links between two blocks, found on full shingle sets; one link for each two components that meet."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows.side != 1], rows[rows.side != 0]
        a, b = [], []
        if len(left) and len(right):
            sets = [np.frombuffer(s, dtype=np.uint64) for s in right.detail]
            sizes = np.array([len(s) for s in sets])
            shingles = np.concatenate(sets)
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
            ids = right.id.to_numpy()
            _, comps = np.unique(np.concatenate([left.component_id, right.component_id]), return_inverse=True)
            mine, theirs = comps[:len(left)], comps[len(left):]
            merged = np.arange(comps.max() + 1)
            for i, x in enumerate(left.itertuples()):
                apart = merged[theirs] != merged[mine[i]]
                if not apart.any():
                    continue
                own = np.frombuffer(x.detail, dtype=np.uint64)
                low = np.searchsorted(shingles, own, side="left")
                found = np.searchsorted(shingles, own, side="right") - low
                at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
                shared = np.bincount(owners[at], minlength=len(sets))
                linked = apart & (shared > 0) & (100 * shared >= percent * (sizes + len(own) - shared))
                for j in np.flatnonzero(linked):
                    if merged[theirs[j]] != merged[mine[i]]:
                        merged[merged == merged[theirs[j]]] = merged[mine[i]]
                        a.append(x.id)
                        b.append(ids[j])
        return pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})

    return run


def _open_members(members: DataFrame, found: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of buckets that still hold several components, and the blocks to deal each bucket into."""
    named = (members.join(found.withColumnRenamed("id", "member"), members.id == F.col("member"), "left")
             .select("band", "id", F.coalesce("component_id", "id").alias("component_id"))
             .join(nodes.select("id", "n_shingles"), "id"))
    several = (named.groupBy("band").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi"),
                                         F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
               .where("lo < hi")
               .select("band", F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
                       .cast("int").alias("blocks")))
    return materialize(named.join(several, "band"))


def _between_blocks(still: DataFrame, detail: DataFrame, compare) -> DataFrame:
    """Run ``compare`` on every two blocks of each bucket; ``detail`` (id, detail) is what it looks at.

    Rows of the first block have ``side`` 0, those of the second 1; a block that meets itself has 2.
    """
    dealt = (still.join(detail, "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    turned = F.col("other") < F.col("block")
    dealt = dealt.select(
        "band", "id", "component_id", "n_shingles", "detail",
        F.when(turned, F.col("other")).otherwise(F.col("block")).alias("x"),
        F.when(turned, F.col("block")).otherwise(F.col("other")).alias("y"),
        F.when(F.col("other") == F.col("block"), 2).otherwise(turned.cast("int")).alias("side"))
    return dealt.groupBy("band", "x", "y").applyInPandas(compare, "a long, b long").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _known(found: DataFrame) -> DataFrame:
    """Components as links from each member to its smallest, which reach the same ids in fewer passes."""
    return found.select(F.col("id").alias("a"), F.col("component_id").alias("b"))


def _shingle_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "detail"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    comes back per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether it is the
    row's own). A text that is NULL, empty or without words has no shingles and
    is linked with nothing. A row without ``doc_id`` is kept and has no component.

    Documents with equal sets are represented by one of them. In a bucket of
    three or more, members are first held against its smallest id only. Many buckets
    of a large group of near copies share that id. Members still apart are then held
    against the most similar one in their bucket, which joins such a group up over a few
    links for each member. Members whose signatures still allow a link are compared among
    themselves on full shingle sets, inside the task that holds a block of the bucket, which
    returns links and no candidates.
    """
    rows = band_rows(percent)
    marks = materialize(sketch(docs, shingle_words))
    sets = materialize(
        marks.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    nodes = (marks.join(sets.select("set_a", "set_b", "id"), ["set_a", "set_b"]).where("doc_id = id")
             .select("id", "n_shingles", "low_bits").dropDuplicates(["id"]))
    nodes = materialize(nodes)
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(2 * PERMUTATIONS // rows - 1)), lambda k: F.xxhash64(
        k, F.substring("low_bits", k * rows + 1, F.lit(rows)))))
    keyed = nodes.select("id", band.alias("band"))
    buckets = materialize(keyed.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("a"), F.count("*").alias("size"))
                          .where("size > 1"))
    members = materialize(keyed.join(buckets.where("size > 2").select("band", F.col("b").alias("hub")), "band"))
    to_hub = members.where("id <> hub")
    pairs = buckets.where("size = 2").select("a", "b").unionByName(
        to_hub.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"))).distinct()
    pairs = materialize(_likely(pairs, nodes, percent))
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(members.select("id")))
    found = connected_components(_confirmed(pairs, texts, shingle_words, percent))
    still = _open_members(members, found, nodes)
    if still.take(1):
        near = materialize(_between_blocks(
            still, nodes.select("id", F.col("low_bits").alias("detail")), _nearest_in_block(percent)).distinct())
        found = connected_components(_known(found).unionByName(
            _confirmed(near.where("a <> b"), texts, shingle_words, percent)))
        possible = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        still = _open_members(members.join(possible, "id", "left_semi"), found, nodes)
    if still.take(1):
        shingles = texts.join(still.select("id").distinct(), "id", "left_semi").mapInArrow(
            _shingle_batches(shingle_words), "id long, detail binary")
        found = connected_components(_known(found).unionByName(
            _between_blocks(still, shingles, _links_in_block(percent))))
    groups = (sets.join(found, "id", "left").select("set_a", "set_b", "copies", F.coalesce("component_id", "id").alias("c"), "id")
              .where("copies > 1 or c <> id").select("set_a", "set_b", "c"))
    return (marks.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("c", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``."""
    gone = near_duplicates(docs, shingle_words, percent).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    # Stored, so that Spark knows how few they are and need not move the texts to them.
    gone = write_and_read_parquet(gone, fresh_dir(docs.sparkSession, "near-copies"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
