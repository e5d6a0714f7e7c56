"""Enrichment of large tables from small lookup tables.

Joins carry no hints: Spark broadcasts a lookup side whose size in bytes allows it,
and otherwise shuffles and splits keys that hold a large share of the rows (one busy line).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedline.sources.executor import ship_by_value

ship_by_value(__name__)

# Largest dictionary (entries) shipped to executors as a broadcast variable.
SIDE_INPUT_MAX_ENTRIES = 1_000_000


def lookup_join(large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join ``large`` to a lookup table on shared column(s) ``on``.

    The key columns appear once. NULL keys never match; duplicate lookup keys
    multiply rows.
    """
    return large.join(small, [on] if isinstance(on, str) else list(on), how)


def broadcast_add(df: DataFrame, key: str, value: str | F.Column, lookup: DataFrame, lookup_key: str,
                  lookup_value: str, out: str, default: int = 0) -> DataFrame:
    """Add ``lookup[key]`` to ``value`` (or ``default`` for an unknown key); keep every row."""
    side = lookup.select(F.col(lookup_key).alias("_k"), F.col(lookup_value).alias("_add"))
    joined = lookup_join(df, side.withColumnRenamed("_k", key), key, "left")
    v = F.col(value) if isinstance(value, str) else value
    return joined.withColumn(out, v + F.coalesce(F.col("_add"), F.lit(default))).drop("_add")


def collect_side_input(lookup: DataFrame, key: str, value: str,
                       max_entries: int = SIDE_INPUT_MAX_ENTRIES) -> dict:
    """A small lookup table as a Python dictionary, refusing tables above ``max_entries``."""
    rows = lookup.select(key, value).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"lookup table has more than {max_entries} rows; join it, or use map_with_dictionary")
    return {r[0]: r[1] for r in rows}


def map_with_dictionary(df: DataFrame, fn: Callable[..., tuple], dictionary: DataFrame, value: str, row_key: Sequence[F.Column],
                        inputs: Sequence[str], schema: T.StructType, passthrough: Sequence[str] = ()) -> DataFrame:
    """As :func:`map_with_lookup`, with a dictionary table of any size.

    ``dictionary`` has one row per key: its key columns, and ``value``. ``row_key`` holds the expressions that give
    a row's key, in the order of those columns. Entries are dealt out to the rows of their key
    (NULLs equal) by a join, so no worker holds more of the dictionary than its rows need. The function gets
    a mapping as before, in which it finds its row's key: a tuple, or the plain value of a single key column.
    """
    keys = [c for c in dictionary.columns if c != value]
    entries = dictionary.select(F.struct(*keys).alias("_entry"), F.col(value).alias("_value"))
    same = F.lit(True)
    for column, own in zip(keys, row_key, strict=True):
        same &= own.eqNullSafe(F.col(f"_entry.{column}"))
    keep = list(passthrough)
    full = T.StructType([df.schema[c] for c in keep] + list(schema.fields))
    stored = to_arrow_schema(full)
    single = len(keys) == 1

    def apply(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in inputs), strict=True)
            found = zip(batch.column("_entry").to_pylist(), batch.column("_value").to_pylist(), strict=True)
            results = [fn(*row, {} if entry is None else {next(iter(entry.values())) if single else tuple(entry.values()): held})
                       for row, (entry, held) in zip(rows, found, strict=True)]
            made = [pa.array([r[i] for r in results], type=stored.field(len(keep) + i).type)
                    for i in range(len(stored) - len(keep))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made], names=stored.names)

    return df.join(entries, same, "left").select(*dict.fromkeys([*keep, *inputs]), "_entry", "_value").mapInArrow(apply, full)


def map_with_lookup(df: DataFrame, fn: Callable[..., tuple], side_input: Mapping, inputs: Sequence[str],
                    schema: T.StructType, passthrough: Sequence[str] = ()) -> DataFrame:
    """Apply a user's row function with a shared read-only dictionary.

    ``fn(*values_of_inputs, lookup)`` returns a tuple matching ``schema``
    after the ``passthrough`` columns. The dictionary is shipped once per
    executor as a broadcast variable; rows travel to Python in Arrow batches.
    For logic a join cannot express; prefer :func:`broadcast_add` otherwise.
    """
    shared = df.sparkSession.sparkContext.broadcast(dict(side_input))
    keep = list(passthrough)
    full = T.StructType([df.schema[c] for c in keep] + list(schema.fields))
    stored = to_arrow_schema(full)

    def apply(batches):
        for batch in batches:
            inputs_of_rows = zip(*(batch.column(c).to_pylist() for c in inputs), strict=True)
            results = [fn(*row, shared.value) for row in inputs_of_rows]
            made = [pa.array([r[i] for r in results], type=stored.field(len(keep) + i).type)
                    for i in range(len(stored) - len(keep))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made], names=stored.names)

    return df.select(*dict.fromkeys(keep + list(inputs))).mapInArrow(apply, full)
