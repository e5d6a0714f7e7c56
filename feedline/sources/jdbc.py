"""Relational databases over JDBC, and a common interface for mirrored tables.

Connection details are always supplied by the caller. A table is read in
parallel by splitting the range of one column into ``num_partitions`` strides;
Spark puts rows below the lower bound and rows with a NULL in that column
into the first stride and rows above the upper bound into the last, so every
row is read exactly once whatever the bounds are.

:class:`TableStore` is what the sync and purge jobs need from a mirrored
table: read it, replace its rows, append to it. :class:`JdbcTableStore` is a
database table; :class:`CatalogTableStore` is a catalog table with the same
behaviour, for deployments that mirror into the lakehouse instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from feedline.sources import tables


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC URL and its properties (``user``, ``password``, ``driver``, ...)."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RangeSplit:
    """Read a table in ``num_partitions`` strides of ``column`` between the bounds."""

    column: str
    lower_bound: str | int
    upper_bound: str | int
    num_partitions: int


def scan_jdbc(spark: SparkSession, conn: JdbcConnection, table: str, split: RangeSplit | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a database table; with ``split`` it is read by several tasks in parallel."""
    reader = (
        spark.read.format("jdbc")
        .option("url", conn.url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .options(**dict(conn.properties))
    )
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", str(split.lower_bound))
            .option("upperBound", str(split.upper_bound))
            .option("numPartitions", str(split.num_partitions))
        )
    return reader.load()


def jdbc_append(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000) -> None:
    """Append rows; each task writes its partition over its own connection in batches."""
    (df.write.format("jdbc").mode("append").option("url", conn.url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**dict(conn.properties)).save())


def jdbc_overwrite(df: DataFrame, conn: JdbcConnection, table: str, truncate: bool = True,
                   batch_size: int = 10_000) -> None:
    """Replace a table's rows; ``truncate`` keeps the table's column definitions."""
    (df.write.format("jdbc").mode("overwrite").option("url", conn.url).option("dbtable", table)
     .option("truncate", "true" if truncate else "false").option("batchsize", str(batch_size))
     .options(**dict(conn.properties)).save())


class TableStore(Protocol):
    """A mirrored table that jobs read, replace and append to."""

    def read(self, spark: SparkSession) -> DataFrame: ...

    def overwrite(self, df: DataFrame) -> None: ...

    def append(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class JdbcTableStore:
    """A database table reached over JDBC."""

    conn: JdbcConnection
    table: str
    split: RangeSplit | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return scan_jdbc(spark, self.conn, self.table, self.split)

    def overwrite(self, df: DataFrame) -> None:
        jdbc_overwrite(df, self.conn, self.table, truncate=True)

    def append(self, df: DataFrame) -> None:
        jdbc_append(df, self.conn, self.table)


@dataclass(frozen=True)
class CatalogTableStore:
    """A catalog table, written with columns aligned by name."""

    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)

    def overwrite(self, df: DataFrame) -> None:
        tables.insert_overwrite(df, self.table)

    def append(self, df: DataFrame) -> None:
        tables.insert_append(df, self.table)
