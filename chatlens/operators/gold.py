"""Gold layer: a star schema of four dimensions and three facts over Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import keys as K

MESSAGE_TYPES = ("chat", "cheer")


def dim_channel(silver_chat: DataFrame) -> DataFrame:
    """Distinct (room id, name) pairs with a positive room id. A renamed channel keeps both
    names under one key on purpose; the uniqueness check reports it."""
    return (silver_chat.where(F.col("room_id") > 0)
            .select(F.col("room_id").alias("channel_key"), F.col("channel").alias("channel_name"))
            .distinct())


def dim_user(silver_chat: DataFrame) -> DataFrame:
    """Per user key, over messages and events: ever a subscriber, and the first date seen."""
    return silver_chat.groupBy("user_key").agg(
        F.bool_or("is_sub").alias("ever_sub"), F.min("dt").alias("first_seen"))


def dim_date(silver_chat: DataFrame) -> DataFrame:
    """Days with chat: weekday (Sunday 0), year and month. No gap filling."""
    days = silver_chat.select(F.col("dt").alias("date_key")).distinct()
    return days.select(
        "date_key",
        K.weekday_sunday_zero(F.col("date_key")).alias("dow"),
        F.year("date_key").cast("int").alias("yr"),
        F.month("date_key").cast("int").alias("mon"),
    )


def dim_game(silver_viewers: DataFrame) -> DataFrame:
    """Distinct categories, excluding null and ''."""
    return (silver_viewers.where(F.col("game").isNotNull() & (F.col("game") != ""))
            .select(F.col("game").alias("game_name")).distinct())


def fact_message(silver_chat: DataFrame) -> DataFrame:
    """Chat and cheer rows, with text length in code points and whether the tag is non-empty."""
    return silver_chat.where(F.col("msg_type").isin(*MESSAGE_TYPES)).select(
        "ts",
        F.col("room_id").alias("channel_key"),
        "user_key",
        F.col("dt").alias("date_key"),
        "bits", "is_sub", "is_mod",
        F.char_length("text").cast("int").alias("msg_len"),
        (F.col("emotes") != "").alias("has_emote"),
        "sentiment_score",
    )


def fact_event(silver_chat: DataFrame) -> DataFrame:
    """Every other typed row (subs, gifts, raids, ...), with the raid size from its payload."""
    return silver_chat.where(
        F.col("msg_type").isNotNull() & ~F.col("msg_type").isin(*MESSAGE_TYPES)
    ).select(
        "ts",
        F.col("room_id").alias("channel_key"),
        "user_key",
        F.col("dt").alias("date_key"),
        F.col("msg_type").alias("event_type"),
        K.raid_viewers(F.col("event_info")).alias("raid_viewers"),
    )


def fact_viewer(silver_viewers: DataFrame) -> DataFrame:
    """One row per audience sample, keyed by channel name."""
    return silver_viewers.select(
        "ts",
        F.col("channel").alias("channel_name"),
        F.col("dt").alias("date_key"),
        F.col("game").alias("game_name"),
        "viewer_count",
    )
