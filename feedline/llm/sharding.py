"""Cut a collection into shards of nearly equal bytes, equal texts staying together.

Texts are dealt by hash into a fixed number of atomic groups, so equal texts
always share one. The groups are put in order, large ones first, and the order is
cut into contiguous shards whose largest is as small as possible: a binary search
finds the smallest capacity at which filling shards greedily needs no more shards
than asked for. Only group totals enter the search. All steps are DataFrame and SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.sources.storage import materialize

#: Atomic groups; a shard of an eighth of the data spans about 4,000 of them.
GROUPS = 1 << 15
#: Cells in which a shard's rows are numbered independently.
CELLS = 1 << 10


def smallest_capacity(sizes: str, shards: int) -> str:
    """SQL for the least capacity at which the array ``sizes`` fits into ``shards`` runs.

    Halving the interval between the largest size and the total 63 times pins
    down a 64-bit integer.
    """
    runs = f"""aggregate({sizes}, named_struct('runs', 1L, 'fill', 0L),
        (s, x) -> if(s.fill + x <= mid, named_struct('runs', s.runs, 'fill', s.fill + x),
                     named_struct('runs', s.runs + 1, 'fill', x)), s -> s.runs)"""
    return f"""aggregate(sequence(1, 63),
        named_struct('lo', coalesce(array_max({sizes}), 0L), 'hi', aggregate({sizes}, 0L, (a, x) -> a + x)),
        (r, i) -> if(r.lo >= r.hi, r, element_at(transform(array(r.lo + (r.hi - r.lo) div 2),
            mid -> if({runs} <= {shards}, named_struct('lo', r.lo, 'hi', mid), named_struct('lo', mid + 1, 'hi', r.hi))), 1)),
        r -> r.lo)"""


def cut_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Assign contiguous runs of the ordered ``groups`` (group_no, bytes): ``(group_no, shard)``.

    The order is by size class, largest first, then by number: small groups come last
    and fill shards evenly whatever large groups there are. ``GROUPS`` bounds the
    one row that holds all totals.
    """
    # Stored at each step, or else the optimiser would repeat a step for every group.
    line = materialize(groups.agg(F.collect_list(F.struct("group_no", "bytes")).alias("g"),
                                  F.greatest(F.sum("bytes"), F.lit(1)).alias("total")))
    line = line.selectExpr(f"""array_sort(transform(g, x -> named_struct(
        'class', -floor(log2(1 + x.bytes * {8.0 * shards} / total)), 'group_no', x.group_no, 'bytes', x.bytes))) as g""")
    line = materialize(line.selectExpr("g", "transform(g, x -> x.bytes) as sizes"))
    line = materialize(line.selectExpr("g", "sizes", f"{smallest_capacity('sizes', shards)} as capacity"))
    line = line.selectExpr("g", """aggregate(sizes, named_struct('at', 0, 'fill', 0L, 'cuts', cast(array() as array<int>)),
        (s, x) -> if(s.fill + x <= capacity, named_struct('at', s.at + 1, 'fill', s.fill + x, 'cuts', s.cuts),
                     named_struct('at', s.at + 1, 'fill', x, 'cuts', concat(s.cuts, array(s.at)))), s -> s.cuts) as cuts""")
    return materialize(line).selectExpr("cuts", "posexplode(g) as (at, x)").selectExpr(
        "x.group_no as group_no", "size(filter(cuts, c -> c <= at)) as shard")


def shard_texts(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every row in one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``. Returned per row: ``doc_id``, ``size`` (UTF-8
    bytes plus one), ``text_crc32``, ``law`` (``bytes``), ``shard``, ``slot`` (the row's
    number in its shard, from 0 without gaps) and ``grown_shard`` (NULL: this law
    makes no promise about more shards). Equal texts share a shard, so where one text makes
    up more than a shard's share of the data, its shard is as much larger. NULL
    texts count as empty. Repeated rows get slots of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group_no")))
    placed = materialize(cut_groups(rows.groupBy("group_no").agg(F.sum("size").alias("bytes")), shards))
    # At most GROUPS rows of two integers.
    rows = rows.join(F.broadcast(placed), "group_no").withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(CELLS)).cast("int"))
    cells = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size"))
    # At most CELLS rows of three integers for each shard.
    return rows.withColumn("inside", inside).join(F.broadcast(cells), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("inside") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
