"""What changed between polls, as messages that keep a topic's latest values equal to the present boards.

A board is an endpoint's latest answer. Each new answer is compared with the one before it, and only new,
changed and vanished arrivals are published. The last answer of every endpoint is kept between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.operators import arrivals
from feedline.operators.arrivals import ARRIVAL_FIELDS
from feedline.operators.ordered import deal_out, value_before
from feedline.sources.files import write_and_read_parquet
from feedline.sources.storage import fresh_dir
from feedline.streaming.arrivals import TopicSink
from feedline.streaming.common import read_all_versions, read_earlier_versions, run_available, write_version

CHANGE_SCHEMA = T.StructType().add("endpoint", "string").add("poll_id", "long").add("key", "string").add("value", "string")
_ANSWER = T.StructType().add("endpoint", "string").add("poll_id", "long").add("body", "string")
# Fields that differ in every poll and tell nothing new.
CLOCK_FIELDS = ("timestamp", "timeToStation")
_POLLS_IN_BLOCK = 100_000
_BYTES_IN_TASK = 32 << 20


def board_changes(answers: DataFrame) -> DataFrame:
    """Differences between each answer and its endpoint's previous one, by ``poll_id``: ``(endpoint, poll_id, key, value)``.

    ``answers`` has ``endpoint``, ``poll_id``, ``body`` and ``published``; published answers are only compared with.
    ``value`` is the arrival's record as JSON if its id is new or a field other than ``CLOCK_FIELDS`` differs, and NULL
    if the id is gone. The last record of an id in an answer counts; records without id and repeated polls don't.

    Every record goes to its own answer and to the next one, where both meet by id. So the work
    is dealt out by answer and id, however many polls an endpoint has, to as many tasks as the size of the answers needs.
    """
    polls = answers.groupBy("endpoint", "poll_id").agg(F.max(F.octet_length("body")).alias("_size")).withColumns(
        {"_back": -F.col("poll_id"), "_block": F.floor(-F.col("poll_id") / _POLLS_IN_BLOCK)})
    # Looking back in reversed order finds the next answer.
    following = value_before(polls, ["endpoint"], ["_back"], "poll_id", "_block", "next_poll").select("endpoint", "poll_id", "next_poll", "_size")
    following = write_and_read_parquet(following, fresh_dir(answers.sparkSession, "next-answers"))
    size = following.agg(F.sum("_size")).first()[0] or 0
    answers = deal_out(answers, ["endpoint", "poll_id"], size, _BYTES_IN_TASK)
    records = arrivals.parse_payloads(answers, keep=("endpoint", "poll_id", "published"), position="position").filter(F.col("id").isNotNull())
    sides = records.join(following.drop("_size"), ["endpoint", "poll_id"]).select(
        "endpoint", F.col("id").alias("key"), F.struct("position", F.struct(*ARRIVAL_FIELDS).alias("record")).alias("held"),
        F.explode(F.array(F.struct(F.when(~F.col("published"), F.col("poll_id")).alias("at"), F.lit(True).alias("now")),
                          F.struct(F.col("next_poll").alias("at"), F.lit(False).alias("now")))).alias("side"))
    sides = sides.filter("side.at IS NOT NULL").withColumn("poll_id", F.col("side.at"))
    met = deal_out(sides, ["endpoint", "poll_id", "key"], size, _BYTES_IN_TASK).groupBy("endpoint", "poll_id", "key").agg(
        F.max(F.when(F.col("side.now"), F.col("held"))).alias("now"), F.max(F.when(~F.col("side.now"), F.col("held"))).alias("before"))
    told = [F.struct(*[F.col(f"{side}.record.{f}") for f in ARRIVAL_FIELDS if f not in CLOCK_FIELDS]) for side in ("now", "before")]
    return met.filter(F.col("now").isNull() | F.col("before").isNull() | ~told[0].eqNullSafe(told[1])).select(
        "endpoint", "poll_id", "key", F.to_json("now.record").alias("value"))


def publish_changes(polls: DataFrame, sink: TopicSink, work_dir: str, checkpoint: str) -> None:
    """Publish what changes on the endpoints' boards as polls land.

    ``polls`` is a stream with ``endpoint``, ``poll_id`` and ``body``. Polls without a JSON array or object in their body are
    no answers. Polls of a micro-batch are taken in order of ``poll_id``; one that lands after a later answer of its endpoint
    was published is left out, as it would put an old board over the present one. A key's messages are
    written in order by one task. A file sink gets one folder for each micro-batch (see :func:`read_changes`).
    """
    state = f"{work_dir}/boards"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_earlier_versions(session, state, _ANSWER, batch_id)
        boards = earlier.join(earlier.agg(F.max("batch").alias("batch")), "batch").select(*_ANSWER.fieldNames())
        # One row for each endpoint goes to the polls, as otherwise all polls of an endpoint would meet in one task.
        shown = boards.select("endpoint", F.col("poll_id").alias("_shown"))
        landed = batch.filter(arrivals.body_kind().isNotNull()).select(*_ANSWER.fieldNames()).join(F.broadcast(shown), "endpoint", "left")
        landed = landed.filter("_shown IS NULL OR poll_id > _shown").drop("_shown")
        answers = boards.withColumn("published", F.lit(True)).unionByName(landed.withColumn("published", F.lit(False)))
        changes = board_changes(answers).repartition("key").sortWithinPartitions("key", "poll_id")
        if sink.path:
            write_version(changes, sink.path, batch_id)
        else:
            changes.select("key", "value").write.format(sink.format).options(**dict(sink.options)).save()
        last = answers.groupBy("endpoint").agg(F.max("poll_id").alias("poll_id"))
        write_version(answers.join(F.broadcast(last), ["endpoint", "poll_id"], "left_semi").select(*_ANSWER.fieldNames())
                      .dropDuplicates(["endpoint", "poll_id"]), state, batch_id)

    run_available(polls.writeStream.foreachBatch(publish), checkpoint)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All changes published to the file sink at ``path``."""
    return read_all_versions(spark, path, CHANGE_SCHEMA).select(*CHANGE_SCHEMA.fieldNames())
