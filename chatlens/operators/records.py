"""Live stream records: decoding, routing, and per-second metrics.

A raw record is base64 of one UTF-8 JSON object. Records that fail any step are dropped;
a record redelivered after a consumer restart (same shard and sequence number) counts once.
The same functions serve the batch jobs and each streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions import emotes as E
from chatlens.functions.json_text import is_json_object
from chatlens.functions.numeric import SCORE_SUM_TYPE, ratio_half_up, score_units
from chatlens.operators import scoring
from chatlens.schemas import LIVE_RECORD_SCHEMA

RECORD_ID = ["shard_id", "seq_no"]
UNKNOWN_CHANNEL = "unknown"


def decode(records: DataFrame) -> DataFrame:
    """Adds ``record`` (the decoded JSON text) and ``_keys`` (its top-level keys); drops
    records that are not base64, not UTF-8, or not a JSON object."""
    text = F.expr("try_to_binary(data, 'base64')").cast("string")
    decoded = records.withColumn("record", text)
    decoded = decoded.withColumn("record", F.when(F.expr("is_valid_utf8(record)"), F.col("record")))
    return decoded.where(is_json_object(F.col("record"))).withColumn("_keys", F.json_object_keys("record"))


def decode_stream_records(records: DataFrame) -> DataFrame:
    """One row per distinct (shard_id, seq_no) that decodes to a JSON object."""
    once = records.dropDuplicates(RECORD_ID)
    return decode(once).select("shard_id", "seq_no", "arrival_ts", "record")


def route(decoded: DataFrame, clock: str = "event") -> DataFrame:
    """Parse decoded records once and classify them.

    A heartbeat has the key ``viewer_count`` and a missing, null or empty ``msg_type``; a
    heartbeat whose count is null is dropped. Everything else is chat. A null or empty channel
    becomes ``unknown``. ``window_ts`` is the whole second of the record's ``ts`` (missing ts
    is 0), so results repeat however records arrive; with ``clock="arrival"`` it is the second
    the stream accepted the record instead.
    """
    parsed = decoded.withColumn("r", F.from_json("record", LIVE_RECORD_SCHEMA))
    keys = F.col("_keys") if "_keys" in decoded.columns else F.json_object_keys("record")
    has_count_key = F.array_contains(keys, "viewer_count")
    heartbeat = has_count_key & (F.coalesce(F.col("r.msg_type"), F.lit("")) == "")
    viewer_count = F.col("r.viewer_count").try_cast("int")
    routed = parsed.select(
        *[c for c in decoded.columns if c not in ("_keys",)],
        F.when(heartbeat, "viewers").otherwise("chat").alias("kind"),
        F.coalesce(F.nullif(F.col("r.channel"), F.lit("")), F.lit(UNKNOWN_CHANNEL)).alias("channel"),
        F.coalesce(F.col("r.ts"), F.lit(0.0)).alias("ts"),
        (F.floor(F.coalesce(F.col("r.ts"), F.lit(0.0))) if clock == "event"
         else F.unix_seconds(F.col("arrival_ts"))).cast("long").alias("window_ts"),
        F.col("r.text").alias("text"),
        F.col("r.emotes").alias("emotes"),
        viewer_count.alias("viewer_count"),
        F.col("r.game").alias("game"),
    )
    return routed.where((F.col("kind") == "chat") | F.col("viewer_count").isNotNull())


def stream_route(records: DataFrame) -> DataFrame:
    """Per decoded record: its id, kind (chat or viewers) and channel."""
    return route(decode_stream_records(records)).select("shard_id", "seq_no", "kind", "channel")


def chat_records(routed: DataFrame, lex) -> DataFrame:
    """Chat records of all types, scored (missing text or tag read as '')."""
    chat = routed.where(F.col("kind") == "chat")
    return scoring.score_chat(chat, lex)


def chat_partials(scored: DataFrame) -> DataFrame:
    """Additive partials per (channel, window_ts): message count and exact score sum."""
    return scored.groupBy("channel", "window_ts").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(score_units(F.col("sentiment_score"))).alias("score_sum"))


def finish_chat_metrics(partials: DataFrame) -> DataFrame:
    """Merge partials (from one pass or many micro-batches) into the per-second metrics."""
    merged = partials.groupBy("channel", "window_ts").agg(
        F.sum("count").cast("long").alias("count"),
        F.round(F.sum(F.col("score_sum").cast(SCORE_SUM_TYPE)), 6).alias("_sum6"))
    micro = (F.col("_sum6") * 1000000).cast("long")
    return merged.select(
        "channel", "window_ts", "count",
        F.col("_sum6").cast("double").alias("sent_sum"),
        ratio_half_up(micro, F.col("count") * 1000000, 3).alias("avg_sentiment"))


def emote_partials(chat: DataFrame) -> DataFrame:
    """Per (channel, window_ts, emote): uses and the earliest ts of a use ('' names skipped)."""
    names = E.non_empty(E.emote_names(F.col("text"), F.col("emotes")))
    uses = chat.select("channel", "window_ts", "ts", F.explode(names).alias("emote"))
    return uses.groupBy("channel", "window_ts", "emote").agg(
        F.count(F.lit(1)).alias("uses"), F.min("ts").alias("first_ts"))


def top_emote(keys: DataFrame, partials: DataFrame) -> DataFrame:
    """Per key of ``keys``: the emote with the most uses, ties to the earliest first use, then
    the smallest name; '' when the second had no emote. ``partials`` may hold several rows per
    (key, emote) from different micro-batches; they are summed first."""
    merged = partials.groupBy("channel", "window_ts", "emote").agg(
        F.sum("uses").alias("uses"), F.min("first_ts").alias("first_ts"))
    best = merged.groupBy(F.col("channel").alias("_c"), F.col("window_ts").alias("_w")).agg(
        F.min_by("emote", F.struct(-F.col("uses"), F.col("first_ts"), F.col("emote"))).alias("_top"))
    joined = keys.join(best, (F.col("channel") == F.col("_c")) & (F.col("window_ts") == F.col("_w")), "left")
    return joined.drop("_c", "_w").withColumn("top_emote", F.coalesce("_top", F.lit(""))).drop("_top")


def heartbeat_partials(routed: DataFrame) -> DataFrame:
    """Per (channel, window_ts): the latest heartbeat by ts, then count, then game."""
    beats = routed.where(F.col("kind") == "viewers").withColumn("game", F.coalesce("game", F.lit("")))
    latest = beats.groupBy("channel", "window_ts").agg(
        F.max_by(F.struct("ts", "viewer_count", "game"), F.struct("ts", "viewer_count", "game")).alias("b"))
    return latest.select("channel", "window_ts", F.col("b.ts").alias("ts"),
                         F.col("b.viewer_count").alias("viewers"), F.col("b.game").alias("game"))


def finish_latest_viewers(partials: DataFrame) -> DataFrame:
    latest = partials.groupBy("channel", "window_ts").agg(
        F.max_by(F.struct("viewers", "game"), F.struct("ts", "viewers", "game")).alias("b"))
    return latest.select("channel", "window_ts", F.col("b.viewers").cast("int").alias("viewers"),
                         F.col("b.game").alias("game"))


def bucket_of(ts: Column, width: int = 15) -> Column:
    return (F.floor(ts / width) * width).cast("long")
