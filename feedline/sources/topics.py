"""Publishing keyed messages to a topic in batch.

Messages are ``(key, value)`` string rows (see
:func:`feedline.operators.messages.encode_messages`). Kafka needs its
connector on the session's classpath; without one, messages can be written to
a file format instead, for example to hand them to another system.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def publish_topic(messages: DataFrame, servers: str, topic: str, options: Mapping[str, str] | None = None) -> None:
    """Write every message to a Kafka topic; each task produces its own partition's rows."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**dict(options or {})).save())


def publish_files(messages: DataFrame, path: str, fmt: str = "json") -> None:
    """Append every message to files at ``path`` in ``fmt``, as a topic stand-in."""
    messages.select("key", "value").write.mode("append").format(fmt).save(path)
