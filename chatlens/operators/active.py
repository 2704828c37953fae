"""Active chatters over any range of days, counted from stored days.

What is stored is who wrote in which channel on which day, once each. A user who wrote on a day counts as
active for the next ``span`` days, but only until the user's next day with a message, where the count goes on.
So every stored row adds one at its day and takes one away when its effect ends, and the running sum of
these changes is the exact number of different users, for windows of any length in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = {"dau": 1, "wau": 7, "mau": 30}


def chatters_by_day(fact_message: DataFrame) -> DataFrame:
    """Who wrote in which channel on which day: distinct ``date_key``, ``channel_key`` and ``user_key``, without
    messages that lack a user or a valid channel."""
    return fact_message.where((F.col("channel_key") > 0) & F.col("user_key").isNotNull()).select(
        "date_key", "channel_key", "user_key").distinct()


def active_chatters(days: DataFrame, spans: dict[str, int] | None = None) -> DataFrame:
    """Per day and channel with messages: different users in the last 1, 7 and 30 calendar days (or ``spans``), and
    ``new_users``, who never wrote there before. ``days`` comes from :func:`chatters_by_day`."""
    spans = spans or SPANS
    own = Window.partitionBy("channel_key", "user_key").orderBy("date_key")
    steps = days.select("date_key", "channel_key", F.lead("date_key").over(own).alias("next"),
                        F.lag("date_key").over(own).isNull().alias("first"))
    until = {name: F.least(F.date_add("date_key", span), F.col("next")) for name, span in spans.items()}
    begins = F.struct(F.col("date_key").alias("dt"), F.lit(1).alias("active"), F.col("first").cast("int").alias("new"),
                      *[F.lit(1).alias(name) for name in spans])
    ends = [F.struct(end.alias("dt"), F.lit(0).alias("active"), F.lit(0).alias("new"),
                     *[F.lit(-1 if name == ended else 0).alias(name) for name in spans]) for ended, end in until.items()]
    changes = steps.select("channel_key", F.explode(F.array(begins, *ends)).alias("c")).groupBy("channel_key", "c.dt").agg(
        *[F.sum(f"c.{n}").alias(n) for n in ("active", "new", *spans)])
    so_far = Window.partitionBy("channel_key").orderBy("dt")
    return changes.select("dt", "channel_key", "active", *[F.sum(name).over(so_far).alias(name) for name in spans],
                          F.col("new").alias("new_users")).where("active > 0").drop("active")


def chatters_between(days: DataFrame, first: str, last: str) -> DataFrame:
    """Per channel: how many different users wrote from ``first`` to ``last``, both included."""
    return days.where(F.col("date_key").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("channel_key").agg(
        F.count_distinct("user_key").alias("chatters"))


def activity(fact_message: DataFrame, source: str) -> DataFrame:
    """Messages and different chatters per day and channel, marked with the ``source`` that they come from."""
    per_user = fact_message.where(F.col("channel_key") > 0).groupBy("date_key", "channel_key", "user_key").agg(
        F.count(F.lit(1)).alias("messages"))
    return per_user.groupBy(F.col("date_key").alias("dt"), "channel_key").agg(
        F.sum("messages").alias("messages"), F.count("user_key").alias("chatters")).select(
        "dt", "channel_key", F.lit(source).alias("source"), "messages", "chatters")
