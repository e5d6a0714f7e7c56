"""Mix sources to target weights with exact quotas of permuted blocks.

A source's documents are put in a fixed random order and cut into blocks. The
mix reads a source's blocks in order, again from the start once all are
used, until its target is reached. How many of a source's blocks go to each output
shard is settled on counts alone: a tree halves the shards, and at every node the
source quotas are split by a multivariate hypergeometric draw, so each shard
gets its exact number of blocks and, on average, the mix's proportions. All
steps are DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.sources.storage import materialize

#: Documents in a block, on average.
BLOCK_ROWS = 512
#: No document is used more often than this.
MOST_PASSES = 2


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], total_percent: int) -> DataFrame:
    """Add each source's ``target`` in words to ``(source, size)``.

    Weights go to the sources in order of their names by code point, repeating, NULL
    last. Targets share ``total_percent`` of all words by weight, but none exceeds
    its source's size times ``MOST_PASSES``; what that cuts off is shared again by
    weight among the others. Equivalently, all open sources are filled at one common
    rate per unit of weight: sources fill up in the order of size over weight, so
    running sums in that order give the rate.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    rows = sources.withColumn("weight", F.element_at(table, (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int")))
    rows = rows.withColumn("most", F.col("size") * float(MOST_PASSES)).withColumn("fills_at", F.col("most") / F.col("weight"))
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.lit(1))
    rows = (rows.withColumn("budget", F.sum("size").over(all_rows) * (total_percent / 100))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("rate", F.when(
                F.col("left") / F.col("open") <= F.col("fills_at"), F.struct("fills_at", (F.col("left") / F.col("open")).alias("rate"))))
            .withColumn("rate", F.min("rate").over(all_rows)["rate"]))
    return rows.select("source", "size", F.least("most", F.coalesce(F.col("rate") * F.col("weight"), F.col("most"))).alias("target"))


def _split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's blocks out to shards: ``(source_no, shard, first_unit, end_unit)``.

    ``quotas`` has ``(source_no, blocks)``. A tree node is one row with the quota of every
    source. Its left half takes a fixed number of blocks, chosen by selection
    sampling over the node's blocks, which is a draw from the multivariate
    hypergeometric distribution.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("q")).select(
        F.lit(0).alias("lo"), F.lit(shards).alias("hi"), F.transform("q", lambda s: s.source_no).alias("sources"),
        F.transform("q", lambda s: s.blocks).alias("counts"))
    span = 1
    while span < shards:
        span *= 2
        nodes = nodes.selectExpr(
            "*", "int((lo + hi) / 2) as mid", "aggregate(counts, 0L, (a, x) -> a + x) as total").selectExpr(
            "*", "if(hi - lo < 2, total, int(ceil(total * (mid - lo) / (hi - lo)))) as half").selectExpr(
            "*", f"""aggregate(sequence(1, size(counts)),
                named_struct('rest', total, 'open', bigint(half), 'got', cast(array() as array<bigint>)),
                (state, s) -> aggregate(
                    if(counts[s - 1] > 0, sequence(1L, counts[s - 1]), cast(array() as array<bigint>)),
                    named_struct('rest', state.rest, 'open', state.open, 'mine', 0L),
                    (u, i) -> if(pmod(xxhash64({seed}, lo, hi, s, i), 1000000007) * u.rest < u.open * 1000000007D,
                        named_struct('rest', u.rest - 1, 'open', u.open - 1, 'mine', u.mine + 1),
                        named_struct('rest', u.rest - 1, 'open', u.open, 'mine', u.mine)),
                    u -> named_struct('rest', u.rest, 'open', u.open, 'got', concat(state.got, array(u.mine)))),
                state -> state.got) as took""")
        nodes = nodes.selectExpr("sources", """explode(if(hi - lo < 2, array(named_struct('lo', lo, 'hi', hi, 'counts', counts)), array(
                named_struct('lo', lo, 'hi', mid, 'counts', took),
                named_struct('lo', mid, 'hi', hi, 'counts', zip_with(counts, took, (c, t) -> c - t))))) as child""").select(
            "sources", "child.*")
    dealt = nodes.select(F.col("lo").alias("shard"), F.explode(F.arrays_zip("sources", "counts")).alias("q")).select(
        F.col("q.sources").alias("source_no"), "shard", F.col("q.counts").alias("blocks"))
    upto = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    return dealt.select("source_no", "shard", (upto - F.col("blocks")).alias("first_unit"), upto.alias("end_unit"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_percent: int = 150,
                shards: int = 8, seed: int = 1) -> DataFrame:
    """Plan a mix of all documents: one row per input row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; NULL is a source of its own and a
    NULL text has no words. Returned: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (the source's, in words), ``taken`` (words the mix takes from this
    document, repeats counted) and ``shards``, one entry for each time it is used. A
    source's taken words come within its longest document of its target, usually far nearer. Rows that repeat
    each other are used equally often up to the target. Empty documents take no words but are carried
    along in the passes over their block.
    """
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", F.col("text")).alias("place"))
    rows = materialize(rows)
    totals = source_targets(rows.groupBy("source").agg(F.sum("size").alias("size")), list(weights), total_percent)
    sizes = rows.groupBy("source").agg(F.count("*").alias("rows"))
    totals = materialize(
        totals.join(sizes, totals["source"].eqNullSafe(sizes["source"])).drop(sizes["source"])
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("cut", F.ceil(F.col("rows") / BLOCK_ROWS).cast("long"))
        .withColumn("passes", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("long"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("size"))
        .withColumnRenamed("size", "source_size"))
    keyed = rows.join(totals, rows["source"].eqNullSafe(totals["source"])).drop(rows["source"]).withColumn(
        "block", F.pmod(F.xxhash64("place"), F.col("cut")))
    # How far each block reaches into its source, and the one in which the last pass ends.
    blocks = keyed.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    reach = F.sum("words").over(Window.partitionBy("source_no").orderBy("block"))
    blocks = materialize(blocks.withColumn("end", reach).select(
        "source_no", "block", (F.col("end") - F.col("words")).alias("begin"), "end", "rest"))
    last = blocks.where("begin < rest and rest <= end").select("source_no", F.col("block").alias("last_block"), "begin")
    keyed = keyed.join(last, "source_no", "left")
    ended = F.col("block") == F.col("last_block")
    # In that block, documents are tried from the longest to the shortest and used while they fit.
    ranked = keyed.where(ended).withColumn("rank", F.row_number().over(
        Window.partitionBy("source_no").orderBy(F.desc("size"), "place", "doc_id")))
    fits = (ranked.groupBy("source_no").agg(F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("line"),
                                            F.first(F.col("rest") - F.col("begin")).alias("room"))
            .select("source_no", F.expr("""aggregate(line, named_struct('room', room, 'used', cast(array() as array<int>)),
                (s, x) -> if(x.size <= s.room + 0.5, named_struct('room', s.room - x.size, 'used', concat(s.used, array(x.rank))), s),
                s -> s.used)""").alias("used")))
    cut = ranked.join(fits, "source_no").withColumn("more", F.array_contains("used", F.col("rank")).cast("long")).drop("rank", "used")
    whole = keyed.where(~F.coalesce(ended, F.lit(False))).withColumn(
        "more", F.when(F.col("last_block").isNull(), F.col("rest") > 0).otherwise(F.col("block") < F.col("last_block")).cast("long"))
    used = whole.unionByName(cut).withColumn("times", F.col("passes") + F.col("more"))

    quotas = totals.join(last, "source_no", "left").select("source_no", (F.col("passes") * F.col("cut") + F.coalesce(
        F.col("last_block") + 1, F.when(F.col("rest") > 0, F.col("cut")), F.lit(0))).alias("blocks"))
    dealt = _split_quotas(quotas, shards, seed).groupBy("source_no").agg(
        F.sort_array(F.collect_list("end_unit")).alias("ends"))
    unit = "p * cut + block"
    return used.join(dealt, "source_no").withColumn("shards", F.expr(
        f"if(times > 0, transform(sequence(0L, times - 1), p -> size(filter(ends, e -> e <= {unit}))), cast(array() as array<int>))")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "shards", "place")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_percent: int = 150,
                    shards: int = 8, seed: int = 1) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as planned, each shard in partitions of its own and shuffled."""
    plan = mix_sources(docs, weights, total_percent, shards, seed).select(
        F.col("doc_id").alias("_id"), F.col("place").alias("_place"), F.posexplode("shards").alias("_pass", "_shard"))
    plan = plan.dropDuplicates(["_id", "_place", "_pass"])
    # The documents' own columns travel in one, so their names can't clash with the plan's.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("_at"))
    joined = rows.join(plan, F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_at") == F.col("_place")))
    # Each shard has partitions of its own, which cut its shuffled order into equal ranges of the key.
    cuts = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    key = F.xxhash64("_place", "_pass")
    cut = F.shiftright((F.shiftright(key, 33) + F.lit(1 << 30)) * F.lit(cuts).cast("long"), 31)
    placed = joined.repartitionById(shards * cuts, (F.col("_shard") * cuts + cut).cast("int"))
    return placed.sortWithinPartitions(key).select("_row.*")
