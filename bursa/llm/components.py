"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursa.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that it
    reaches.  Links of an id to itself and null ids are ignored.

    In each round every id joins its smallest neighbour, then the group that
    this one has joined.  The links between groups go on to the next round, so
    a graph of n ids takes about log(n) rounds and its links shrink at once."""
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = written(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("of"), "to"), "joins")
        further = joins.select(F.col("of").alias("to"), F.col("to").alias("next"))
        joins = written(joins.join(further, "to").select("of", F.col("next").alias("to")), "joins")
        if labels is None:
            labels = joins.select(F.col("of").alias("id"), F.col("to").alias("component"))
        else:
            moved = labels.join(joins, labels.component == joins.of, "left")
            labels = written(moved.select("id", F.coalesce("to", "component").alias("component")), "labels")
        start = joins.select(F.col("of").alias("a"), F.col("to").alias("start"))
        end = joins.select(F.col("of").alias("b"), F.col("to").alias("end"))
        between = links.join(start, "a").join(end, "b").where("start <> end")
        links = written(between.select(F.col("start").alias("a"), F.col("end").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
