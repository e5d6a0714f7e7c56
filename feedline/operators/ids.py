"""Id assignment for loaded rows.

Two kinds of ids are offered. Dense ids run on without gaps from a table's
highest id and follow a key order; they cost one range shuffle. Unique ids
need no coordination at all: each task numbers its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.operators.ordered import assign_dense_positions


def assign_dense_ids(df: DataFrame, order_by: Sequence[str], start_after: int | Column = 0,
                     id_col: str = "record_id", num_blocks: int | None = None) -> DataFrame:
    """Ids ``start_after + 1 .. start_after + n`` in ascending ``order_by`` order, no gaps.

    Sorting is NULLs first with strings in binary order. Ids assume a single
    writer per target between reading its highest id and appending.
    """
    return assign_dense_positions(df, order_by, start_after, id_col, num_blocks)


def assign_unique_ids(df: DataFrame, id_col: str = "uid") -> DataFrame:
    """Prepend a unique, non-negative 64-bit id; gaps between tasks, no shuffle."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def continue_unique_ids(df: DataFrame, start_after: int, id_col: str = "record_id") -> DataFrame:
    """As :func:`assign_unique_ids`, with every id greater than ``start_after``."""
    ids = F.monotonically_increasing_id() + F.lit(int(start_after) + 1)
    return df.select(ids.alias(id_col), *df.columns)
