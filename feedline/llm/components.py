"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id it can reach: ``(id, component_id)``.

    ``links`` has the long columns ``a`` and ``b``. Links are re-pointed at ever
    smaller neighbours until each id has one link, to an id that has none to a smaller one.
    That takes a number of passes that grows with the logarithm of the graph. A pass only
    groups and joins, so an id with very many links is spread over tasks like any other
    large join key. Ids without links are not in the result.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        lowest = materialize(_lowest(links))
        if not lowest.where("low <> high").take(1):
            return lowest.select("id", F.col("low").alias("component_id"))
        links = materialize(_to_smallest(links, lowest))


def _lowest(links: DataFrame) -> DataFrame:
    """Each id's smallest and largest link to a smaller id; an id that others link to counts as linked to itself."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("id"), "b"), F.struct(F.col("b").alias("id"), "b"))))
    return ends.groupBy("id").agg(F.min("b").alias("low"), F.max("b").alias("high"))


def _to_smallest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Follow each link one step further down, then link all smaller neighbours of an id to the smallest of them."""
    further = links.join(lowest, links["b"] == lowest["id"]).select("a", F.col("low").alias("b"))
    smallest = further.groupBy("a").agg(F.min("b").alias("low"))
    return (further.join(smallest, "a")
            .select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
            .where("a <> b").distinct())
