"""Web pages as WARC archives: written and read by Spark, in files of any size.

A large archive is read by many tasks, each from the middle of the file. They cut
it at every occurrence of the record magic, which may also stand inside a payload, and
note where a record that began there would end. Only pieces that can be reached from
the start of the file, each from the end of the one before, are records; the others belong
to the payload around them. Reachability is settled by pointer jumping over runs of
records that follow each other directly, one row for most parts of a file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.sources.executor import ship_by_value
from feedline.sources.storage import fresh_dir

ship_by_value(__name__)

MAGIC = "WARC/"
#: What ends a record, and what ends the header of a record or of an HTTP message.
END, BLANK = "\r\n\r\n", "\r\n\r\n"
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder; what is read back has a known size."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit(_PAGE), F.coalesce(page_id.cast("string"), F.lit("none")))


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record for each row of ``pages`` to WARC files in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Of records
    with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest page
    id is a response and the others are revisits that refer to it. NULL html is an empty payload.
    A NULL id counts as the smallest; rows that repeat the response's id are responses
    too. A page without address is stored under its record id, and white space inside
    an address is left out.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html").cast("long"))
    key = F.when(F.col("bytes") >= revisit_bytes, F.sha2("html", 256))
    copies = _stored(rows.select(key.alias("same"), "page_id").where("same is not null").groupBy("same").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "page-copies")
    rows = rows.withColumn("same", key).join(copies, "same", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(BLANK))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")
    rows = rows.withColumns({"again": again, "http": http}).withColumn("body", F.when(F.col("again"), F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC + "1.1\r\nWARC-Type: "), F.when(F.col("again"), F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <"), _page_uri(F.col("page_id")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.when(uri != "", uri).otherwise(_page_uri(F.col("page_id"))),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1("html"),
        F.when(F.col("again"), F.concat(F.lit(f"\r\nWARC-Profile: {_IDENTICAL}\r\nWARC-Refers-To: <"), _page_uri(F.col("first_id")), F.lit(">")))
        .otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length("http") + F.octet_length("body")).cast("string"), F.lit(BLANK), F.col("http"), F.col("body"))
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(head: Column, name: str) -> Column:
    """Value of a header line, NULL if there is none."""
    found = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", F.rtrim(found))


def _head(value: Column) -> Column:
    return F.substring_index(value, BLANK, 1)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` cut at every magic, each piece with the size of a record that began there.

    ``place`` rises along each part of a file that one task reads; ``part`` is where that part begins.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), "value")
    head = F.when(F.col("value").rlike(r"^[0-9]+\.[0-9]+\r\n"), _head(F.col("value")))
    whole = F.octet_length(head) + len(BLANK) + _field(head, "Content-Length").try_cast("long") + len(END) + len(MAGIC)
    return lines.select("file", "part", "place", (F.octet_length("value") + len(MAGIC)).cast("long").alias("bytes"),
                        whole.alias("whole"), "value")


def _reachable(first: np.ndarray, after: np.ndarray, lands: np.ndarray) -> np.ndarray:
    """Which runs of records are reached from the one at offset 0.

    Run ``i`` begins at ``first[i]`` and ends at ``after[i]``, where a record begins if
    ``lands[i]``. Each round doubles the distance that is jumped.
    """
    n = len(first)
    jump = np.append(np.where(lands, np.searchsorted(first, after, side="right") - 1, n), n)
    reached = np.append(first == 0, False)
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            return reached[:n]
        reached, jump = more, jump[jump]


_SPANS = "file string, part long, low long, high long, owner long"


def _verify_chain(runs: pd.DataFrame) -> pd.DataFrame:
    """Ranges of pieces in one file that are records, or parts of the record at offset ``owner``."""
    runs = runs.sort_values("first", ignore_index=True)
    first, last, after = (runs[c].to_numpy(np.int64) for c in ("first", "last", "after"))
    part, low, high = (runs[c].to_numpy(np.int64) for c in ("part", "low", "high"))
    lands = runs["landing"].notna().to_numpy()
    reached = _reachable(first, after, lands)
    # A run may be entered in its middle: what stands before is payload of the record that led there.
    entry = low.copy()
    leads = np.flatnonzero(reached & lands)
    entry[np.searchsorted(first, after[leads], side="right") - 1] = runs["landing"].to_numpy()[leads].astype(np.int64)
    torn = reached & np.append(first[1:] < after[:-1], False)
    before = np.maximum.accumulate(np.where(reached, np.arange(len(runs)), -1))
    before = np.append(-1, before[:-1])
    inner = (before >= 0) & (first < after[before])
    rows = [
        # Whole records; the last of a run is left out if its payload holds the magic.
        (reached, entry, high - torn, np.full(len(runs), -1)),
        (torn, high, high, last),
        (inner, low, np.where(reached, entry - 1, high), last[before]),
    ]
    made = pd.concat([pd.DataFrame({"part": part[at], "low": a[at], "high": b[at], "owner": own[at]}) for at, a, b, own in rows])
    made.insert(0, "file", runs["file"].iloc[0])
    return made[made["low"] <= made["high"]]


def _record_spans(pieces: DataFrame) -> DataFrame:
    """Where the records are among ``pieces``: one row for most parts of a file."""
    along = Window.partitionBy("file", "part").orderBy("place")
    rows = pieces.select("file", "part", "place", "bytes", "whole").withColumn(
        "at", F.sum("bytes").over(along) - F.col("bytes"))
    follows = F.lag(F.col("at") + F.col("whole")).over(along) == F.col("at")
    rows = rows.withColumn("run", F.sum(F.when(follows, 0).otherwise(1)).over(along))
    # Offsets in the file: the sizes of all earlier parts come first, and the magic stands before its piece.
    sizes = pieces.groupBy("file", "part").agg(F.sum("bytes").alias("size"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("file", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - len(MAGIC)).alias("begin"))
    rows = rows.join(begins, ["file", "part"]).withColumn("at", F.col("at") + F.col("begin"))
    # A piece that can't begin a record leads nowhere, but may be part of a payload.
    after = F.coalesce(F.col("at") + F.col("whole"), F.lit(-1))
    rows = _stored(rows.select("file", "part", "place", "run", "at", after.alias("after")), "warc-offsets")
    runs = _stored(rows.groupBy("file", "part", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("after").alias("after"),
        F.min("place").alias("low"), F.max("place").alias("high")), "warc-runs")
    landings = rows.join(runs.select("file", F.col("after").alias("at")).distinct(), ["file", "at"]).select(
        "file", F.col("at").alias("after"), F.col("place").alias("landing"))
    return _stored(runs.join(landings, ["file", "after"], "left").groupBy("file").applyInPandas(_verify_chain, _SPANS), "warc-spans")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``: one row each.

    Returned: ``record_type``, ``record_id``, ``uri``, ``refers_to`` (a record id), ``digest`` (as
    stored), ``payload_bytes`` and ``payload``. For HTTP messages the payload is the message's body,
    and ``payload_bytes`` the length it states, which revisits state without the body.
    A record that the end of its file cuts off, and anything behind a record whose length is wrong, is left out.
    """
    pieces = _stored(_pieces(spark, path), "warc-pieces")
    spans = _record_spans(pieces)
    found = pieces.join(spans, ["file", "part"]).where("place between low and high")
    torn = found.where("owner >= 0").groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("part", "place", "value"))).alias("all")).select(
        F.array_join("all.value", MAGIC).alias("value"))
    records = found.where("owner < 0").select("value").unionByName(torn)
    records = records.withColumn("head", _head(F.col("value"))).withColumn("length", _field(F.col("head"), "Content-Length").try_cast("int"))
    block = F.expr(f"substring(cast(value as binary), octet_length(head) + {len(BLANK) + 1}, length)")
    records = records.withColumn("block", block).where("octet_length(block) = length")
    http = F.coalesce(_field(F.col("head"), "Content-Type"), F.lit("")).startswith("application/http")
    records = records.withColumn("http", F.when(http, _head(F.col("block").cast("string"))))
    payload = F.expr(f"if(http is null, block, substring(block, octet_length(http) + {len(BLANK) + 1}))")
    head = F.col("head")
    return records.select(
        _field(head, "WARC-Type").alias("record_type"), _field(head, "WARC-Record-ID").alias("record_id"),
        _field(head, "WARC-Target-URI").alias("uri"), _field(head, "WARC-Refers-To").alias("refers_to"),
        _field(head, "WARC-Payload-Digest").alias("digest"),
        F.coalesce(_field(F.col("http"), "Content-Length").try_cast("long"), F.octet_length(payload).cast("long")).alias("payload_bytes"),
        payload.alias("payload"))


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, f"^<{_PAGE}(-?[0-9]+)>$", 1).try_cast("long")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` in the new folder ``path`` and describe what is read back.

    See :func:`write_archives` for rows with NULLs and repeats. Returned per page: ``page_id``, ``payload_bytes``,
    ``payload_digest`` (SHA-1, of the payload read for responses), ``record_type`` and ``refers_to``
    (a page id, NULL for responses). No pages give no rows.
    """
    write_archives(pages, path)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.regexp_extract("digest", "^sha1:(.*)$", 1))
    return read_archives(pages.sparkSession, path).select(
        _page_id("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        _page_id("refers_to").alias("refers_to"))
