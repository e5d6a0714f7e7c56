"""Exact quantiles of groups of any size.

Equal values are counted before anything else, and the counts are dealt out in ranges of
group and value. Running sums within each range, on top of what earlier ranges of the
group hold, tell how many values lie at or below each one. So a group that
holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.operators.ordered import BLOCK, with_range_blocks


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per ``keys`` tuple (NULLs equal), one column for each of ``percents``.

    The quantile at Q per cent is the smallest value that at least Q % of the group's
    values don't exceed. NULL values are left out, and groups without others have no row.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    blocked = with_range_blocks(counts, [F.col(c).asc_nulls_first() for c in [*keys, value]])
    within = blocked.withColumn("_upto", F.sum("_n").over(Window.partitionBy(BLOCK, *keys).orderBy(value)))
    # One row for each block that a group reaches into.
    group = Window.partitionBy(*keys)
    carried = blocked.groupBy(BLOCK, *keys).agg(F.sum("_n").alias("_in")).select(
        BLOCK, *[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], F.sum("_in").over(group).alias("_all"),
        (F.sum("_in").over(group.orderBy(BLOCK)) - F.col("_in")).alias("_before"))
    same = within[BLOCK] == carried[BLOCK]
    for i, c in enumerate(keys):
        same &= within[c].eqNullSafe(carried[f"_k{i}"])
    placed = within.join(carried, same).withColumn("_share", (F.col("_upto") + F.col("_before")) * 100)
    return placed.groupBy(*keys).agg(
        *[F.min(F.when(F.col("_share") >= F.col("_all") * q, F.col(value))).alias(name) for name, q in percents.items()])
