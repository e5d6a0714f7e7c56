"""Catalog tables: reading targets that may not exist yet, and writing with aligned columns.

Spark's ``insertInto`` binds columns by position, so two columns of the same
type can silently swap. Every insert here first aligns the incoming columns
to the target's by name (and casts to the target's types); an incoming
batch lacking a target column is rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumns(ValueError):
    """An incoming batch lacks columns the target table defines."""


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def scan_table_or_empty(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """Read ``name``, or an empty DataFrame of ``schema`` when the table does not exist.

    Only a missing table reads as empty; any other failure surfaces.
    """
    if table_exists(spark, name):
        return spark.table(name)
    return spark.createDataFrame([], schema)


def conform_columns(df: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Select the target's columns, in its order and types; extra columns are dropped."""
    missing = [f.name for f in target_schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumns(f"incoming rows lack target column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])


def insert_append(df: DataFrame, table: str) -> None:
    """Append to an existing table, columns matched by name."""
    spark = df.sparkSession
    conform_columns(df, spark.table(table).schema).write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table, keeping its definition; columns matched by name.

    ``df`` must not read from ``table`` itself; stage such input first.
    """
    spark = df.sparkSession
    conform_columns(df, spark.table(table).schema).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def partition_value(col: str) -> Column:
    """A text column as a partition value: ``=`` and the text, NULL for NULL.

    Partition folders can't tell an empty text from NULL, so text columns are not used as they are.
    """
    return F.concat(F.lit("="), F.col(col))


def save_table(df: DataFrame, table: str, path: str | None = None, fmt: str | None = None,
               partition_by: Sequence[str] = ()) -> None:
    """Create ``table`` from ``df`` if it is missing, else append by column name.

    A new table is written at ``path`` when given (an external table in the
    shared storage) and partitioned by ``partition_by``. For a text column ``c`` the
    partitions are those of an added column ``c_partition`` (see :func:`partition_value`), on which
    readers filter to skip partitions. Rows are brought together by partition, so
    each gets few files. An existing table keeps its own format and partitioning; name the
    same ``partition_by`` when appending to it.
    """
    spark = df.sparkSession
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    df = df.withColumns({f"{c}_partition": partition_value(c) for c in texts}) if texts else df
    partition_by = [f"{c}_partition" if c in texts else c for c in partition_by]
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if table_exists(spark, table):
        insert_append(df, table)
        return
    writer = df.write.mode("errorifexists")
    if fmt:
        writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def create_empty_table(spark: SparkSession, table: str, schema: T.StructType, path: str,
                       fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Define an empty external table of ``schema`` at ``path``."""
    writer = spark.createDataFrame([], schema).write.format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
