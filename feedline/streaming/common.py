"""Shared pieces of the streaming jobs: sources, runs, and versioned sinks.

Landed tables are read with the file stream source, which tracks the files
it has processed in its checkpoint; a restart from the same checkpoint reads
only new files. Jobs that keep their result as a table write each micro-batch
to a new attempt folder under ``<root>/batch=<id>/``; readers take exactly one
attempt per batch, so a micro-batch replayed after a failure is never counted
twice and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedline.sources.storage import new_attempt, path_exists


# Default cap on landed files per micro-batch.
MAX_FILES_PER_TRIGGER = 64


def landed_table_path(tables_dir: str, name: str) -> str:
    """Streaming path of table ``name``: its folder, or its single Parquet file as a one-file glob."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_landed(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A streaming DataFrame over Parquet files landing at ``path`` (folder or glob).

    ``max_files_per_trigger`` bounds the size of a micro-batch, and with it
    the rows any one group of a stateful operator sees at once, also when a
    stream starts on a large backlog; ``None`` takes everything available.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; the checkpoint records progress."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    return query


def write_version(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> DataFrame:
    """Write one micro-batch's output to a new attempt folder of that batch; return what was written.

    With ``partition_by``, rows are first brought together by that column, so each of its folders gets few files.
    """
    path = new_attempt(f"{root}/batch={batch_id}")
    df = df.hint("rebalance", partition_by) if partition_by else df
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_all_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every micro-batch output under ``root``, with its ``batch`` number.

    When a batch was written more than once (a replay), one attempt is taken:
    the first in name order. The list of attempts is small and goes to the rows, as
    otherwise all rows of a micro-batch would meet in one task.
    """
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()),
                                                     T.StructField("attempt", T.StringType())])
    versions = spark.read.schema(with_batch).option("basePath", root).parquet(f"{root}/batch=*/attempt=*")
    # With a count, Spark finds the attempts by hashing; it would sort all rows for the least text.
    attempts = versions.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 0")
    chosen = attempts.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return versions.join(F.broadcast(chosen), ["batch", "attempt"], "left_semi").drop("attempt")


def read_earlier_versions(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What micro-batches before ``batch_id`` wrote under ``root``; empty if none did."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("bigint"))
    return read_all_versions(spark, root, schema).filter(F.col("batch") < batch_id)


def read_latest_version(spark: SparkSession, root: str, schema: T.StructType,
                        keys: list[str] | None = None) -> DataFrame:
    """The newest output under ``root``: of the whole result, or per ``keys`` group."""
    versions = read_all_versions(spark, root, schema)
    if not keys:
        newest = versions.agg(F.max("batch").alias("batch"))
        return versions.join(F.broadcast(newest), "batch").select(*schema.fieldNames())
    newest = versions.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return versions.join(newest, [*keys, "batch"]).select(*schema.fieldNames())
