"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.corpus import staged


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node, or the node itself; combined before the shuffle."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (u, v) that is not the smallest of its component: ``node`` and
    ``component``, the smallest one.

    Stars are contracted in turns: each node links its larger neighbours to the smallest node it
    knows, then the smaller ones. The number of edges never grows and the turns needed follow the
    logarithm of the longest path, whatever the size of a component. Each turn is stored, so a lost
    executor repeats one turn at most.
    """
    now = staged(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct(), "links")
    seen = None
    while True:
        both = now.union(now.select("v", "u"))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        lower = large.distinct()
        low = lower.join(_least(lower), "u")
        small = low.select("u", F.col("least").alias("v")).union(
            low.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")))
        now = staged(small.distinct(), "links")
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
