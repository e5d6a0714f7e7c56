"""Publishing keyed records to a sharded stream from the executors.

The client follows the batch call of a Kinesis client:
``put_records(StreamName=..., Records=[{"PartitionKey": k, "Data": b}, ...])``
returning ``{"FailedRecordCount": n, "Records": [...]}`` where a failed entry
holds an ``ErrorCode``. Records are sent by the tasks that hold them, in
batches of at most ``batch_size``; a batch may reject single records, and only
those are sent again, in later batches, up to ``max_attempts`` tries each.
Delivery is at least once: a task retried after a lost executor sends its
records again.

Each record's outcome (delivered or not, attempts) is written by Spark to a
delivery log under the shared work folder, so the job's result survives the
tasks that produced it and failed records can be replayed from it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators.ordered import deal_out
from feedline.sources.executor import ship_by_value
from feedline.sources.files import write_and_read_parquet
from feedline.sources.storage import completed_outputs, fresh_dir, new_attempt

ship_by_value(__name__)

MAX_BATCH_RECORDS = 500
_KEYS_IN_TASK = 1_000_000

OUTCOME_SCHEMA = T.StructType([
    T.StructField("PartitionKey", T.StringType()),
    T.StructField("Data", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


class ShardClient(Protocol):
    def put_records(self, StreamName: str, Records: list[dict]) -> dict: ...


def _send_all(client: ShardClient, stream: str, rows: list[tuple], batch_size: int,
              max_attempts: int, backoff_seconds: float) -> Iterator[tuple]:
    """Send ``rows``, each ending in key and data; yield each one's outcome once it is delivered or given up."""
    pending = [(row, 0) for row in rows]
    while pending:
        retry: list[tuple[tuple, int]] = []
        for start in range(0, len(pending), batch_size):
            chunk = pending[start:start + batch_size]
            request = [{"PartitionKey": row[-2], "Data": (row[-1] or "").encode("utf-8")} for row, _ in chunk]
            try:
                answers = client.put_records(StreamName=stream, Records=request)["Records"]
            except Exception as exc:
                answers = [{"ErrorCode": type(exc).__name__, "ErrorMessage": str(exc)}] * len(chunk)
            for (row, tries), answer in zip(chunk, answers):
                tries += 1
                if "ErrorCode" not in answer:
                    yield *row, tries, True, None
                elif tries >= max_attempts:
                    yield *row, tries, False, str(answer.get("ErrorCode"))
                else:
                    retry.append((row, tries))
        if retry and backoff_seconds:
            time.sleep(min(backoff_seconds * (2 ** (retry[0][1] - 1)), 5.0))
        pending = retry


def publish_shards(records: DataFrame, client_factory: Callable[[], ShardClient], stream: str,
                   log_path: str, batch_size: int = MAX_BATCH_RECORDS, max_attempts: int = 5,
                   backoff_seconds: float = 0.05, keep: Sequence[str] = ()) -> DataFrame:
    """Send ``(PartitionKey, Data)`` rows from the executors and return their outcomes.

    Runs as one Spark job: each task opens one client, sends its rows and
    writes one outcome per record to ``log_path`` (Parquet, a new folder), with the record's ``keep`` columns. Records that
    failed ``max_attempts`` times have ``delivered = false``.
    """
    if batch_size > MAX_BATCH_RECORDS or batch_size < 1:
        raise ValueError(f"batch_size must be between 1 and {MAX_BATCH_RECORDS}")
    sent = records.select(*keep, "PartitionKey", "Data")
    schema = T.StructType([*sent.schema.fields[:len(keep)], *OUTCOME_SCHEMA.fields])

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        rows: list[tuple] = []
        for pdf in batches:
            rows.extend(pdf.itertuples(index=False, name=None))
            if len(rows) >= batch_size * 20:
                yield _frame(_send_all(client, stream, rows, batch_size, max_attempts, backoff_seconds), schema)
                rows = []
        if rows:
            yield _frame(_send_all(client, stream, rows, batch_size, max_attempts, backoff_seconds), schema)

    sent.mapInPandas(send, schema).write.mode("errorifexists").parquet(log_path)
    return records.sparkSession.read.parquet(log_path)


def resume_publishing(records: DataFrame, keys: Sequence[str], client_factory: Callable[[], ShardClient], stream: str,
                      log_dir: str, parts: int = 4, **options) -> DataFrame:
    """Send the records that no earlier run has delivered, and return those that this run delivers.

    ``keys`` tell records apart. Every run adds its outcomes to the delivery log in the folder ``log_dir``, one
    part of the records at a time: a run that is stopped loses at most the log of the part being sent, whose records are sent
    again by the next run. A record that the log holds as delivered is never sent again, and one that never got
    through stays unlogged as delivered, so the next run tries it again. ``options`` go to :func:`publish_shards`.
    """
    spark = records.sparkSession
    done = completed_outputs(spark, f"{log_dir}/attempt=*")
    if done:
        # Only the keys of the log are held in memory; the records, with their data, pass by unsorted.
        logged = spark.read.parquet(*done).filter("delivered").select(*keys)
        logged = deal_out(logged, keys, logged.count(), _KEYS_IN_TASK)
        records = records.join(logged.hint("shuffle_hash"), list(keys), "left_anti")
    rest = write_and_read_parquet(records.select(*keys, "PartitionKey", "Data"), fresh_dir(spark, "undelivered"))
    runs = []
    if not rest.isEmpty():
        for part in range(parts):
            share = rest.filter(F.pmod(F.xxhash64(*keys), F.lit(parts)) == part)
            runs.append(new_attempt(log_dir))
            publish_shards(share, client_factory, stream, runs[-1], keep=keys, **options)
    if not runs:
        return rest
    return spark.read.parquet(*runs).filter("delivered").select(*keys, "PartitionKey", "Data")


def _frame(outcomes: Iterable[tuple], schema: T.StructType) -> pd.DataFrame:
    return pd.DataFrame(list(outcomes), columns=schema.fieldNames())


def delivered(outcomes: DataFrame) -> DataFrame:
    """The records a publish run got through, as ``(PartitionKey, Data)``."""
    return outcomes.filter("delivered").select("PartitionKey", "Data")


def failed(outcomes: DataFrame) -> DataFrame:
    """The records that never got through, with their last error."""
    return outcomes.filter("NOT delivered").select("PartitionKey", "Data", "attempts", "error")
