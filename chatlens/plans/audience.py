"""Audience analysis as jobs over raw chat and heartbeats. None of them needs message scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import audience, gold, silver
from chatlens.session import stage_parquet
from chatlens.tables import read_table


def _chat(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.silver_rows(read_table(spark, base_dir, "chat_log"))


def _messages(chat: DataFrame) -> DataFrame:
    return gold.fact_message(chat.withColumn("sentiment_score", F.lit(None).cast("double")))


def broadcast_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broadcast with its time span, audience, chat activity and subscriptions."""
    viewers = silver.silver_viewers(read_table(spark, base_dir, "viewer_beats"))
    return audience.broadcast_report(viewers, _chat(spark, base_dir))


def raid_impact_job(spark: SparkSession, base_dir: str, span: int = audience.RAID_SPAN) -> DataFrame:
    """Each raid with the chat before and after it and the new chatters it brought."""
    chat = _chat(spark, base_dir)
    return audience.raid_impact(gold.fact_event(chat), _messages(chat), span)


def audience_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pair of channels with common chatters, and how alike their audiences are."""
    return audience.audience_overlap(_messages(_chat(spark, base_dir)))


def channel_name_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which name each room had from when to when."""
    return audience.channel_name_history(_chat(spark, base_dir))


def category_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category with its audience, and the chat while it was being streamed."""
    viewers = gold.fact_viewer(silver.silver_viewers(read_table(spark, base_dir, "viewer_beats")))
    chat = stage_parquet(_chat(spark, base_dir).select("ts", "channel", "msg_type", "user_key"), "silver-rows")
    return audience.category_report(viewers, chat)


def busiest_moments_job(spark: SparkSession, base_dir: str, span: int = audience.MOMENT_SPAN) -> DataFrame:
    """The busiest five minutes of each channel and day."""
    return audience.busiest_moments(stage_parquet(_messages(_chat(spark, base_dir)).select(
        "ts", "date_key", "channel_key", "user_key"), "fact-message"), span)
