"""What was known at the time of an event: an as-of lookup that no busy key can hold up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def known_at(events: DataFrame, facts: DataFrame, width: float = HOUR) -> DataFrame:
    """``events`` (``key``, ``at`` and any other columns) with ``value``: the greatest value of the ``facts`` (``key``,
    ``at``, ``value``) of the same key that aren't later than the event, or null. Null keys match nothing; times
    aren't null.

    A key's time is cut into slots of ``width``, which are sorted by different tasks. What was known before a slot
    begins comes from one value per earlier slot.
    """
    slot = F.floor(F.col("at") / width).alias("slot")
    facts = facts.where(F.col("key").isNotNull()).select("key", slot, "at", "value")
    slots = facts.select("key", "slot", "value").unionByName(
        events.where(F.col("key").isNotNull()).select("key", slot), allowMissingColumns=True).groupBy("key", "slot").agg(
        F.max("value").alias("value"))
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    # Without a time these rows come first in their slot.
    carried = slots.select("key", "slot", F.max("value").over(earlier).alias("value")).where(F.col("value").isNotNull())
    rows = events.select("*", slot, F.lit(True).alias("event")).unionByName(
        facts.unionByName(carried, allowMissingColumns=True), allowMissingColumns=True)
    so_far = Window.partitionBy("key", "slot").orderBy("at")
    return rows.withColumn("value", F.when(F.col("key").isNotNull(), F.max("value").over(so_far))).where("event").drop("slot", "event")
