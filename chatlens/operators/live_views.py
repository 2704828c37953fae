"""Live dashboard views over the merged store at a given ``now``.

Items are chat rows with ``now - span <= window_ts <= now``; *recent* means
``window_ts >= now - 15``. Filters on ``window_ts`` commute with the per-key merge, so they
are applied to the raw item log first and reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import polarity as P
from chatlens.functions.numeric import ratio_half_up
from chatlens.operators import live_store as S

SPAN = 300
RECENT = 15
BUCKET = 15
STALE_AFTER = 30
TOP_K = 7


def default_now(items: DataFrame) -> int:
    """The newest second written to the store (one small aggregate)."""
    value = items.agg(F.max("window_ts")).first()[0]
    return int(value) if value is not None else 0


@dataclass
class LiveState:
    """Merged chat items and heartbeat rows within ``span`` seconds before ``now``."""

    items: DataFrame      # channel, window_ts, count, avg_sentiment, top_emote (defaults filled)
    viewers: DataFrame    # merged heartbeat rows in range, prefixed channel, name, viewers, game
    now: int

    @classmethod
    def from_items(cls, metric_items: DataFrame, now: int | None = None, span: int = SPAN) -> "LiveState":
        if now is None:
            now = default_now(metric_items)
        in_range = metric_items.where(F.col("window_ts").between(now - span, now))
        chat = S.merge_chat_items(in_range).select(
            "channel", "window_ts",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
            F.coalesce("top_emote", F.lit("")).alias("top_emote"),
        )
        return cls(items=chat, viewers=S.merge_viewer_items(in_range), now=now)

    def recent(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("window_ts") >= self.now - RECENT)


def live_items(state: LiveState) -> DataFrame:
    return state.items.orderBy("window_ts", F.asc_nulls_first("channel"))


def live_latest_viewers(state: LiveState) -> DataFrame:
    """Newest heartbeat row per channel name in range (ties to the later write)."""
    latest = state.viewers.groupBy("name").agg(
        F.max_by(F.struct("viewers", "game", "window_ts"), F.struct("window_ts", "write_seq")).alias("r"))
    return latest.select(F.col("name").alias("channel"), F.col("r.viewers").alias("viewers"),
                         F.col("r.game").alias("game"), F.col("r.window_ts").alias("window_ts"))


def live_channel_activity(state: LiveState) -> DataFrame:
    """Every item channel with its recent message count, plus a total row (channel null)."""
    recent_count = F.when(F.col("window_ts") >= state.now - RECENT, F.col("count")).otherwise(0)
    per = state.items.groupBy("channel").agg(F.sum(recent_count).cast("long").alias("recent"))
    total = per.agg(F.coalesce(F.sum("recent"), F.lit(0)).cast("long").alias("recent")).select(
        F.lit(None).cast("string").alias("channel"), "recent")
    return per.unionByName(total)


def default_selection(state: LiveState) -> str:
    """The channel with the most items, ties to the smallest name ('all' if no items)."""
    row = (state.items.groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc_nulls_last("channel")).first())
    return row["channel"] if row is not None and row["channel"] is not None else "all"


def live_channel_view(state: LiveState, sel: str = "all") -> DataFrame:
    """Items of channel ``sel``; all items when no item has that channel."""
    flag = state.items.agg(F.max((F.col("channel") == F.lit(sel)).cast("int")).alias("_has"))
    flag = flag.withColumn("_k", F.lit(0))
    joined = state.items.withColumn("_k", F.lit(0)).join(F.broadcast(flag), "_k")
    view = joined.where(F.coalesce(F.col("_has"), F.lit(0)).eqNullSafe(0) | (F.col("channel") == F.lit(sel)))
    return view.drop("_k", "_has")


def _weighted(view: DataFrame):
    return F.sum(F.col("avg_sentiment") * F.col("count")), F.sum("count")


def headline_parts(state: LiveState, view: DataFrame) -> DataFrame:
    weighted, total = _weighted(state.recent(view))
    return state.recent(view).agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("messages"),
        F.coalesce(F.try_divide(weighted, total), F.lit(0.0)).alias("_mean"))


def live_headline(state: LiveState, view: DataFrame) -> DataFrame:
    """Recent messages, messages per second (÷15, 1 place) and the weighted mean score."""
    parts = headline_parts(state, view)
    return parts.select(
        "messages",
        ratio_half_up(F.col("messages"), F.lit(RECENT), 1).alias("rate"),
        F.when(F.col("messages") == 0, F.lit(0.0)).otherwise(F.round("_mean", 2)).alias("sentiment"))


def live_mood(state: LiveState, view: DataFrame) -> DataFrame:
    """Mood label of the unrounded recent mean, and a 0-100 gauge of it."""
    parts = headline_parts(state, view).withColumn(
        "_m", F.when(F.col("messages") == 0, F.lit(0.0)).otherwise(F.col("_mean")))
    return parts.select(
        P.label(F.col("_m")).alias("mood"),
        (F.lit(50.0) + F.lit(50.0) * F.least(F.greatest(F.col("_m"), F.lit(-1.0)), F.lit(1.0))).alias("gauge"))


def live_current_viewers(latest: DataFrame, sel: str = "all") -> DataFrame:
    """Sum of every channel's latest audience, or one channel's audience and category."""
    if sel == "all":
        return latest.agg(F.coalesce(F.sum("viewers"), F.lit(0)).cast("long").alias("viewers"),
                          F.lit(None).cast("string").alias("game"))
    one = latest.where(F.col("channel") == F.lit(sel))
    return one.agg(F.coalesce(F.max("viewers"), F.lit(0)).cast("long").alias("viewers"),
                   F.max("game").alias("game"))


def live_top_emotes(view: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` emotes that topped the most messages: each item credits its top emote with
    its whole message count. ``pct`` is the rounded percent of the leader."""
    weights = (view.where(F.col("top_emote") != "")
               .groupBy(F.col("top_emote").alias("emote"))
               .agg(F.sum("count").cast("long").alias("weight")))
    top = weights.orderBy(F.desc("weight"), F.asc("emote")).limit(k)
    # k rows at most from here on, so the unpartitioned windows below are tiny.
    w = Window.orderBy(F.desc("weight"), F.asc("emote"))
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "_lead", F.max("weight").over(Window.partitionBy()))
    return ranked.select(
        "rank", "emote", "weight",
        F.coalesce(ratio_half_up(F.col("weight") * 100, F.col("_lead"), 0), F.lit(0.0)).cast("int").alias("pct"))


def live_current_emote(state: LiveState, view: DataFrame) -> DataFrame:
    """Newest recent non-empty top emote; else the view's leading emote; else '-'."""
    recent = state.recent(view).where(F.col("top_emote") != "")
    newest = recent.select(F.lit(1).alias("_p"), F.col("top_emote").alias("emote"),
                           (-F.col("window_ts")).alias("_o1"), F.col("top_emote").alias("_o2"))
    leader = live_top_emotes(view, 1).select(F.lit(2).alias("_p"), "emote",
                                              F.lit(0).cast("long").alias("_o1"), F.col("emote").alias("_o2"))
    both = newest.unionByName(leader)
    return both.agg(F.coalesce(F.min_by("emote", F.struct("_p", "_o1", "_o2")), F.lit("-")).alias("emote"))


def _bucketed(view: DataFrame) -> DataFrame:
    return view.withColumn("bucket", (F.floor(F.col("window_ts") / BUCKET) * BUCKET).cast("long"))


def _closed_buckets(view: DataFrame) -> DataFrame:
    """Buckets seen in the view minus the newest, as one row holding a small array."""
    b = _bucketed(view)
    return b.agg(F.array_remove(F.sort_array(F.collect_set("bucket")), F.max("bucket")).alias("_buckets"))


def live_rate_series(view: DataFrame) -> DataFrame:
    """Messages per (bucket, channel) over closed 15 s buckets and the view's channels, 0-filled."""
    b = _bucketed(view)
    buckets = _closed_buckets(view).withColumn("_k", F.lit(0))
    channels = view.select("channel").distinct().withColumn("_k", F.lit(0))
    grid = channels.join(F.broadcast(buckets), "_k").select("channel", F.explode("_buckets").alias("bucket"))
    sums = b.groupBy(F.col("bucket").alias("_b"), F.col("channel").alias("_c")).agg(F.sum("count").alias("_m"))
    joined = grid.join(sums, (F.col("bucket") == F.col("_b")) & F.col("channel").eqNullSafe(F.col("_c")), "left")
    return joined.select("bucket", "channel", F.coalesce("_m", F.lit(0)).cast("long").alias("messages"))


def live_sentiment_series(view: DataFrame) -> DataFrame:
    """Count-weighted mean score per closed bucket across channels (3 places, 0 if empty)."""
    b = _bucketed(view)
    weighted, total = _weighted(b)
    per = b.groupBy(F.col("bucket").alias("_b")).agg(weighted.alias("_w"), total.alias("_n"))
    buckets = _closed_buckets(view).select(F.explode("_buckets").alias("bucket"))
    joined = buckets.join(per, F.col("bucket") == F.col("_b"), "left")
    return joined.select("bucket", F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit(0.0))
                         .otherwise(F.round(F.col("_w") / F.col("_n"), 3)).alias("sentiment"))


def live_viewer_ranking(latest: DataFrame) -> DataFrame:
    """Every channel's latest audience, largest first, as a percent of the largest."""
    lead = latest.agg(F.max("viewers").alias("_lead")).withColumn("_k", F.lit(0))
    joined = latest.withColumn("_k", F.lit(0)).join(F.broadcast(lead), "_k")
    pct = F.when(F.coalesce("_lead", F.lit(0)) == 0, F.lit(0)).otherwise(
        ratio_half_up(F.col("viewers") * 100, F.col("_lead"), 0))
    return (joined.select("channel", "viewers", "game", pct.cast("int").alias("pct"))
            .orderBy(F.desc_nulls_last("viewers"), F.asc_nulls_first("channel")))


def live_staleness(state: LiveState) -> DataFrame:
    """Newest item second and whether it is more than 30 s old (no items: stale)."""
    latest = state.items.agg(F.max("window_ts").alias("latest"))
    return latest.select(
        F.col("latest").cast("long").alias("latest"),
        (F.col("latest").isNull() | (F.lit(state.now) - F.col("latest") > STALE_AFTER)).alias("is_stale"))


def live_dashboard_feed(state: LiveState) -> DataFrame:
    """What the dashboard polls: chat items in range plus each channel's latest audience."""
    chat = state.items.select(
        F.lit("chat").alias("kind"), "channel", "window_ts", "count", "avg_sentiment", "top_emote",
        F.lit(None).cast("int").alias("viewers"), F.lit(None).cast("string").alias("game"))
    viewers = live_latest_viewers(state).select(
        F.lit("viewers").alias("kind"), "channel", "window_ts",
        F.lit(None).cast("long").alias("count"), F.lit(None).cast("double").alias("avg_sentiment"),
        F.lit(None).cast("string").alias("top_emote"), "viewers", "game")
    return chat.unionByName(viewers)
