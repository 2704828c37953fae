"""Live store merges, retention and dashboard views as jobs over the item write log.

``now`` defaults to the newest second in the log. ``sel`` picks a channel for the views that
can be restricted to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import live_store as S
from chatlens.operators import live_views as V
from chatlens.operators.records import UNKNOWN_CHANNEL
from chatlens.plans.publish import save_table
from chatlens.session import run_folder
from chatlens.tables import read_table

CHAT_STORE_COLUMNS = ["channel", "window_ts", "count", "sent_sum", "avg_sentiment", "top_emote", "expire_at"]
VIEWER_STORE_COLUMNS = ["channel", "window_ts", "name", "viewers", "game", "expire_at"]


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_items")


def _state(spark: SparkSession, base_dir: str, now: int | None) -> V.LiveState:
    return V.LiveState.from_items(_items(spark, base_dir), now)


def upsert_chat_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the chat item writes and store one row per (channel, second); merging is a pure
    function of the write log, so replaying a batch's writes changes nothing."""
    merged = S.merge_chat_items(_items(spark, base_dir)).select(*CHAT_STORE_COLUMNS)
    return save_table(merged, "live_chat_metrics", run_folder(spark, "live-store"))


def upsert_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the heartbeat item writes (last write wins) into their own table, apart from chat."""
    merged = S.merge_viewer_items(_items(spark, base_dir)).select(*VIEWER_STORE_COLUMNS)
    return save_table(merged, "live_viewers", run_folder(spark, "live-store"))


def compact_store(spark: SparkSession, items: DataFrame, store_dir: str, now: int,
                  ttl: int = S.DEFAULT_TTL) -> tuple[str, str]:
    """Rewrite the merged store without expired rows: ``<store_dir>/chat`` and ``/viewers``."""
    chat = S.merge_chat_items(items).where(F.col("window_ts") + ttl > now).select(*CHAT_STORE_COLUMNS)
    viewers = S.merge_viewer_items(items).where(F.col("window_ts") + ttl > now).select(*VIEWER_STORE_COLUMNS)
    chat_path, viewer_path = f"{store_dir}/chat", f"{store_dir}/viewers"
    chat.write.mode("overwrite").parquet(chat_path)
    viewers.write.mode("overwrite").parquet(viewer_path)
    return chat_path, viewer_path


def expire_metrics_job(spark: SparkSession, base_dir: str, now: int | None = None,
                       ttl: int = S.DEFAULT_TTL) -> DataFrame:
    """Retention: rewrite the store without rows older than ``ttl``, and list what is kept."""
    items = _items(spark, base_dir)
    if now is None:
        now = V.default_now(items)
    chat_path, viewer_path = compact_store(spark, items, run_folder(spark, "live-store"), now, ttl)
    chat = spark.read.parquet(chat_path)
    viewers = spark.read.parquet(viewer_path)
    # Readers skip expired rows too, so a store compacted earlier still reads correctly.
    return S.live_rows(chat, viewers, now, ttl).select("kind", "channel", "window_ts", "expire_at")


def stream_batch_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch of the store: chat messages handled and channels seen."""
    return S.batch_summary(_items(spark, base_dir))


def live_items_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Chat metric rows of the last five minutes, oldest first."""
    return V.live_items(_state(spark, base_dir, now))


def live_latest_viewers_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Newest audience row per channel within the last five minutes."""
    return V.live_latest_viewers(_state(spark, base_dir, now))


def live_channel_activity_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Channel picker: each channel's recent messages and an all-channel total."""
    return V.live_channel_activity(_state(spark, base_dir, now))


def live_channel_view_job(spark: SparkSession, base_dir: str, now: int | None = None,
                          sel: str | None = None) -> DataFrame:
    """Live items of one channel (default the busiest), or all when it has none."""
    state = _state(spark, base_dir, now)
    if sel is None:
        sel = V.default_selection(state)
    return V.live_channel_view(state, sel)


def live_channel_view_for_job(spark: SparkSession, base_dir: str, sel: str = UNKNOWN_CHANNEL,
                              now: int | None = None) -> DataFrame:
    """Live items of the channel that the caller names (default: records without a channel), or
    all when it has none. ``now`` defaults to the channel's newest second, else the newest of all."""
    items = _items(spark, base_dir)
    if now is None:
        own, newest = S.chat_items(items).agg(
            F.max(F.when(F.col("channel") == sel, F.col("window_ts"))), F.max("window_ts")).first()
        now = next((int(t) for t in (own, newest) if t is not None), 0)
    return V.live_channel_view(V.LiveState.from_items(items, now), sel).select(
        "channel", "window_ts", "count", "avg_sentiment", "top_emote")


def live_headline_job(spark: SparkSession, base_dir: str, now: int | None = None, sel: str = "all") -> DataFrame:
    """Recent messages, messages per second and weighted mean score of the view."""
    state = _state(spark, base_dir, now)
    return V.live_headline(state, V.live_channel_view(state, sel))


def live_mood_job(spark: SparkSession, base_dir: str, now: int | None = None, sel: str = "all") -> DataFrame:
    """Mood label and gauge position from the view's recent mean score."""
    state = _state(spark, base_dir, now)
    return V.live_mood(state, V.live_channel_view(state, sel))


def live_current_viewers_job(spark: SparkSession, base_dir: str, now: int | None = None,
                             sel: str = "all") -> DataFrame:
    """Total current audience, or one channel's audience and category."""
    return V.live_current_viewers(V.live_latest_viewers(_state(spark, base_dir, now)), sel)


def live_top_emotes_job(spark: SparkSession, base_dir: str, now: int | None = None, sel: str = "all") -> DataFrame:
    """Top seven emotes of the view by the messages of the seconds they topped."""
    state = _state(spark, base_dir, now)
    return V.live_top_emotes(V.live_channel_view(state, sel))


def live_current_emote_job(spark: SparkSession, base_dir: str, now: int | None = None,
                           sel: str = "all") -> DataFrame:
    """The emote to show now: newest recent top emote, else the leader, else '-'."""
    state = _state(spark, base_dir, now)
    return V.live_current_emote(state, V.live_channel_view(state, sel))


def live_rate_series_job(spark: SparkSession, base_dir: str, now: int | None = None,
                         sel: str = "all") -> DataFrame:
    """Messages per channel in closed 15-second buckets, zero-filled."""
    state = _state(spark, base_dir, now)
    return V.live_rate_series(V.live_channel_view(state, sel))


def live_sentiment_series_job(spark: SparkSession, base_dir: str, now: int | None = None,
                              sel: str = "all") -> DataFrame:
    """Weighted mean score per closed 15-second bucket."""
    state = _state(spark, base_dir, now)
    return V.live_sentiment_series(V.live_channel_view(state, sel))


def live_viewer_ranking_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Channels by current audience, each as a percent of the largest."""
    return V.live_viewer_ranking(V.live_latest_viewers(_state(spark, base_dir, now)))


def live_staleness_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Newest chat second and whether it is more than 30 seconds old."""
    return V.live_staleness(_state(spark, base_dir, now))


def live_dashboard_feed_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """What the live dashboard polls: recent chat items and latest audiences."""
    return V.live_dashboard_feed(_state(spark, base_dir, now))
