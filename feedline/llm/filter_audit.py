"""How filters interact: what each removes in every order in which they could run.

A document's failures are one bit mask, so all orders follow from the counts of the masks. A
walk through the subsets of filters in Gray-code order switches one filter at a time
and keeps, for every mask, how many of its failures are switched on; documents survive while
that number is 0. The stored survivors of all subsets give every step of every order
as a difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.sources.executor import ship_by_value

ship_by_value(__name__)

_WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["rows", "good", "toxic"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repeats its words, shouts, or holds markup symbols.

    Below 100 words; distinct words below 80 %; capitals A-Z above 10 % of the characters; any of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return [F.size(words) < 100, F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
            F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10, text.rlike("[#$%&*|]")]


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Sums of ``counts`` (one row per mask) over the masks that pass each subset of filters."""
    states = np.zeros((1 << filters, counts.shape[1]), dtype=np.int64)
    active = np.zeros(len(masks), dtype=np.int64)
    left = counts.sum(axis=0)
    states[0] = left
    subset = 0
    for step in range(1, 1 << filters):
        bit = step & -step
        subset ^= bit
        hit = (masks & bit) > 0
        if subset & bit:
            left = left - counts[hit & (active == 0)].sum(axis=0)
            active[hit] += 1
        else:
            active[hit] -= 1
            left = left + counts[hit & (active == 0)].sum(axis=0)
        states[subset] = left
    return states


def audit_orders(masks: np.ndarray, counts: np.ndarray, letters: str) -> pd.DataFrame:
    """Every step of every order of the filters ``letters``, of which filter ``i`` has bit ``i`` in ``masks``."""
    states = survivors(masks, counts, len(letters))
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    fails = {x: counts[(masks & bit[x]) > 0, 0].sum() for x in letters}
    alone = {x: counts[masks == bit[x], 0].sum() for x in letters}
    rows = []
    for order in permutations(letters):
        on = 0
        for step, x in enumerate(order, 1):
            removed = states[on] - states[on | bit[x]]
            on |= bit[x]
            rows.append(("".join(order), step, x, states[on][0], removed[0], fails[x] - removed[0], alone[x], removed[1], removed[2]))
    made = pd.DataFrame(rows, columns=["filter_order", "step", "letter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    made["shapley"] = made.groupby("letter")["removed"].transform("sum")
    return made.drop(columns="letter").astype({"step": "int32"})


_STEPS = ("filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _audit_parts(letters: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                table = np.array([[cell["mask"], *(cell[c] for c in COUNTS)] for cell in cells], dtype=np.int64)
                made = audit_orders(table[:, 0], table[:, 1:], letters)
                made.insert(0, "part", part)
                yield made

    return run


def audit_filters(docs: DataFrame, labels: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """Audit the four filters of :func:`text_failures` and a fifth that removes repeated texts.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. The fifth filter fails
    documents whose text a smaller ``doc_id`` has, kept or not. For each language (NULL is the same as the empty
    one), order and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but removed
    earlier), ``unique_fails`` (failing nothing else), good and toxic ones among the removed, and ``shapley``, what
    the filter removes summed over all orders. NULL texts are empty. A NULL id is the largest; of rows that repeat an
    id with its text, one passes the fifth filter. Of repeated labels the largest counts. No documents give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mask = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(text_failures(text))), F.lit(0))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("same"), mask.alias("mask"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies of a text are counted where they are read, so a frequent text is a few rows from here on.
    copies = rows.groupBy("same", "part", "mask", "good", "toxic").agg(
        F.count("*").alias("rows"), F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")).alias("least"))
    first = F.row_number().over(Window.partitionBy("same").orderBy("least", "part", "good", "toxic")) == 1
    repeated = 1 << (len(letters) - 1)
    parts = copies.withColumn("first", first).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("first").cast("long").alias("rows")),
            F.struct((F.col("mask") + repeated).alias("mask"), (F.col("rows") - F.col("first").cast("long")).alias("rows")))).alias("cell"))
    cells = parts.select("part", "cell.*", "good", "toxic").groupBy("part", "mask").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("good")).alias("good"), F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))
    lists = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    return lists.mapInPandas(_audit_parts(letters), "part string, " + _STEPS)
