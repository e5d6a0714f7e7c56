"""Finding what a target does not hold yet: deduplication, anti-joins, set difference.

These are the operators of an incremental load. Each one shrinks its inputs
with a partial (map-side) aggregate before any shuffle, so repeated rows and
hot keys are collapsed where they are read rather than where they meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.sources.files import write_and_read_parquet
from feedline.sources.storage import fresh_dir


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` tuple, NULLs equal.

    Without ``order_by`` the surviving row is arbitrary. With ``order_by``
    the survivor is the row with the smallest ``order_by`` values; it is
    found with ``min``/``min_by`` (a hash aggregate when the other columns
    are fixed-width) or a ``min`` over a struct, all of which aggregate
    partially on each map task instead of sorting whole groups, so a key
    holding a large share of the rows does not land on one task unreduced.
    """
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fixed_width = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    if len(order_by) == 1 and all(isinstance(df.schema[c].dataType, fixed_width) for c in rest):
        # min and min_by over fixed-width values run as a hash aggregate.
        first = order_by[0]
        picked = df.groupBy(*keys).agg(
            F.min(first).alias(first), *[F.min_by(c, first).alias(c) for c in rest])
        return picked.select(*df.columns)
    first = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    picked = df.groupBy(*keys).agg(first)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def _match_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = part if cond is None else cond & part
    return cond


def anti_join_new(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str],
                  null_safe: bool = True) -> DataFrame:
    """Rows of ``incoming`` whose ``keys`` tuple matches no row of ``existing``.

    ``null_safe`` (the default) treats NULL as equal to NULL; with plain SQL
    equality any NULL key part makes a row look new. A missing target
    (``None``) keeps every row. The target side is reduced to its distinct
    key tuples first; the join strategy (broadcast or shuffle) is left to
    adaptive execution, which sees the reduced size at run time.
    """
    if existing is None:
        return incoming
    keys = list(keys)
    target = existing.select(*keys).distinct()
    return incoming.join(target, _match_condition(incoming, target, keys, null_safe), "left_anti")


def except_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct rows of ``source`` equal to no row of ``target`` (whole rows, NULLs equal).

    Columns of ``target`` are matched to ``source`` by name, not position.
    See :func:`distinct_absent` for how the target is searched.
    """
    return distinct_absent(source, target.select(*source.columns), source.columns)


def copy_changes(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """What turns the rows ``held`` into those ``wanted``, copies counted: ``action``, the row and ``copies``.

    Both sides are counted in one aggregation over all columns of ``wanted``, so NULLs are equal and no join is needed.
    """
    rows = wanted.columns
    both = wanted.select(*rows, F.lit(1).alias("_more")).unionByName(held.select(*rows, F.lit(-1).alias("_more")))
    more = both.groupBy(*rows).agg(F.sum("_more").alias("_more")).filter("_more <> 0")
    return more.select(F.when(F.col("_more") > 0, "insert").otherwise("delete").alias("action"), *rows,
                       F.abs("_more").cast("bigint").alias("copies"))


def high_water_mark(df: DataFrame, id_col: str = "record_id",
                    alias: str = "max_record_id") -> DataFrame:
    """One row holding the highest ``id_col``, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias(alias))


def high_water_mark_value(df: DataFrame | None, id_col: str = "record_id") -> int:
    """The highest ``id_col`` as a Python integer; 0 for an empty or missing table."""
    if df is None:
        return 0
    return int(high_water_mark(df, id_col).first()[0])


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def load_decision(source: DataFrame, target: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Counts on both sides of a sync and the action they call for.

    One row: ``source_rows`` and ``target_rows`` (repeats counted),
    ``new_rows`` (distinct source rows absent from the target, NULLs equal)
    and ``action``: ``first_load`` for an empty target, ``append`` when there
    are new rows, else ``none``. Both sides are tagged and grouped on all key
    columns in one aggregation, so no join is needed.
    """
    keys = list(keys or source.columns)
    tagged = source.select(*keys, F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_t")))
    per_row = tagged.groupBy(*keys).agg(F.sum("_s").alias("_s"), F.sum("_t").alias("_t"))
    counts = per_row.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.count_if((F.col("_s") > 0) & (F.col("_t") == 0)).alias("new_rows"),
    )
    return counts.withColumn(
        "action",
        F.when(F.col("target_rows") == 0, F.lit("first_load"))
        .when(F.col("new_rows") > 0, F.lit("append"))
        .otherwise(F.lit("none")),
    )


def distinct_absent(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str],
                    null_safe: bool = True) -> DataFrame:
    """Distinct ``keys`` tuples of ``incoming`` that ``existing`` does not hold.

    The distinct incoming tuples are stored first, so their size is known when the
    target is searched for them: a small batch is sent to the target's tasks
    and the target is not shuffled. Only tuples found there are then taken off the
    batch. NULLs are equal; with ``null_safe=False`` a tuple with a NULL part counts as
    absent even when the target holds it, as under plain SQL equality.
    """
    keys = list(keys)
    new = incoming.select(*keys).distinct()
    if existing is None:
        return new
    new = write_and_read_parquet(new, fresh_dir(incoming.sparkSession, "new-keys"))
    target = existing.select(*keys)
    held = target.join(new, _match_condition(target, new, keys, null_safe), "left_semi").distinct()
    return new.join(held, _match_condition(new, held, keys, null_safe), "left_anti")
