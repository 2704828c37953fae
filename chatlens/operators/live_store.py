"""The live metrics store: merging item writes, retention, and per-batch summaries.

The store is a write log of items keyed by (channel, second). Chat items carry additive
partials (message count, score sum) plus last-write values (top emote, expiry); heartbeat
items are keyed with the ``#viewers#`` prefix and follow last-write-wins. Merging is a
grouped aggregate, so it is cheap to recompute and safe against retried writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.numeric import SCORE_SUM_TYPE, ratio_half_up

VIEWER_PREFIX = "#viewers#"
DEFAULT_TTL = 1800


def is_viewer_item(channel: Column) -> Column:
    return channel.startswith(VIEWER_PREFIX)


def chat_items(items: DataFrame) -> DataFrame:
    return items.where(~is_viewer_item(F.col("channel")))


def viewer_items(items: DataFrame) -> DataFrame:
    return items.where(is_viewer_item(F.col("channel")))


def _latest_write_per_batch(items: DataFrame) -> DataFrame:
    """A retried batch writes its items again: keep one write per (channel, second, batch)."""
    cols = [c for c in items.columns if c not in ("channel", "window_ts", "batch_id")]
    latest = items.groupBy("channel", "window_ts", "batch_id").agg(
        F.max_by(F.struct(*cols), F.col("write_seq")).alias("w"))
    return latest.select("channel", "window_ts", "batch_id", *[F.col(f"w.{c}").alias(c) for c in cols])


def merge_chat_items(items: DataFrame) -> DataFrame:
    """One row per (channel, window_ts): counts and sums add across batches, the mean follows
    from them (3 places, half-up, null for no messages), and the latest write sets the top
    emote (null as '') and expiry. Also keeps ``write_seq`` of that latest write.

    Sums are exact decimals, so the result does not depend on how writes were batched.
    """
    needed = chat_items(items).select("channel", "window_ts", "batch_id", "write_seq", "count", "sent_sum",
                                      "top_emote", "expire_at")
    once = _latest_write_per_batch(needed)
    merged = once.groupBy("channel", "window_ts").agg(
        F.sum(F.coalesce("count", F.lit(0))).cast("long").alias("count"),
        F.round(F.sum(F.coalesce(F.col("sent_sum").cast(SCORE_SUM_TYPE), F.lit(0))), 6).alias("_sum6"),
        F.max_by(F.struct("top_emote", "expire_at", "write_seq"), F.col("write_seq")).alias("_last"),
    )
    micro = (F.col("_sum6") * 1000000).cast("long")
    return merged.select(
        "channel", "window_ts", "count",
        F.col("_sum6").cast("double").alias("sent_sum"),
        ratio_half_up(micro, F.col("count") * 1000000, 3).alias("avg_sentiment"),
        F.coalesce(F.col("_last.top_emote"), F.lit("")).alias("top_emote"),
        F.col("_last.expire_at").alias("expire_at"),
        F.col("_last.write_seq").alias("write_seq"),
    )


def merge_viewer_items(items: DataFrame) -> DataFrame:
    """One row per prefixed (channel, window_ts): the latest write wins (game null as '')."""
    merged = viewer_items(items).groupBy("channel", "window_ts").agg(
        F.max_by(F.struct("name", "viewers", "game", "expire_at", "write_seq"), F.col("write_seq")).alias("w"))
    return merged.select(
        "channel", "window_ts",
        F.col("w.name").alias("name"), F.col("w.viewers").alias("viewers"),
        F.coalesce(F.col("w.game"), F.lit("")).alias("game"),
        F.col("w.expire_at").alias("expire_at"), F.col("w.write_seq").alias("write_seq"),
    )


def live_rows(chat_rows: DataFrame, viewer_rows: DataFrame, now: int, ttl: int = DEFAULT_TTL) -> DataFrame:
    """Stored rows of both kinds that have not expired at ``now``: (kind, channel, window_ts,
    expire_at = window_ts + ttl). A row is kept while ``window_ts + ttl > now``."""
    both = (chat_rows.select(F.lit("chat").alias("kind"), "channel", "window_ts")
            .unionByName(viewer_rows.select(F.lit("viewers").alias("kind"), "channel", "window_ts")))
    return (both.where(F.col("window_ts") + ttl > now)
            .withColumn("expire_at", (F.col("window_ts") + ttl).cast("long")))


def batch_summary(items: DataFrame) -> DataFrame:
    """Per micro-batch: chat messages handled, and sorted channels seen on each stream."""
    once = _latest_write_per_batch(items.select("channel", "window_ts", "batch_id", "write_seq", "count"))
    viewer = is_viewer_item(F.col("channel"))
    return once.groupBy("batch_id").agg(
        F.sum(F.when(~viewer, F.coalesce("count", F.lit(0))).otherwise(0)).cast("long").alias("n"),
        F.sort_array(F.collect_set(F.when(~viewer, F.col("channel")))).alias("channels"),
        F.sort_array(F.collect_set(F.when(viewer, F.expr(f"substring(channel, {len(VIEWER_PREFIX) + 1})"))))
        .alias("viewer_channels"),
    )
