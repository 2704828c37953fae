"""Streaming jobs run to completion over the stream-records table (available-now trigger)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions import polarity as P
from chatlens.operators import active, gold, silver
from chatlens.operators import live_views as V
from chatlens.session import run_folder
from chatlens.streaming import events
from chatlens.streaming import ingest as I
from chatlens.tables import read_table, stream_table


def _lex(spark: SparkSession, base_dir: str) -> P.Lexicons:
    return P.load_lexicons(read_table(spark, base_dir, "word_lexicon"), read_table(spark, base_dir, "emote_lexicon"))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream-records table of ``base_dir`` read as a stream."""
    return stream_table(spark, base_dir, "stream_records")


def live_chat_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream chat records into the store; return the merged per-second metrics."""
    run = run_folder(spark, "live-chat")
    I.chat_ingest(_records(spark, base_dir), _lex(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return I.chat_store(spark, f"{run}/store")


def live_viewer_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream heartbeats into the store; return the latest per channel and second."""
    run = run_folder(spark, "live-viewers")
    I.viewer_ingest(_records(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return I.viewer_store(spark, f"{run}/store")


def live_stream_dashboard_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Stream chat and heartbeats into one store, then serve the dashboard feed from that store."""
    run = run_folder(spark, "live")
    I.live_ingest(_records(spark, base_dir), _lex(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return V.live_dashboard_feed(I.live_state(spark, f"{run}/store", now))


def stream_rate_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream chat counts per channel into 15-second event-time buckets."""
    run = run_folder(spark, "rate-series")
    I.bucket_ingest(_records(spark, base_dir), _lex(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return I.rate_series(spark, f"{run}/store")


def stream_sentiment_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream chat scores into 15-second event-time buckets across channels."""
    run = run_folder(spark, "sentiment-series")
    I.bucket_ingest(_records(spark, base_dir), _lex(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return I.sentiment_series(spark, f"{run}/store")


def channel_live_periods_job(spark: SparkSession, base_dir: str, ttl: int = I.TTL) -> DataFrame:
    """Stream both kinds of records; return when each channel was live, with its chat and peak audience."""
    run = run_folder(spark, "live-periods")
    events.period_ingest(_records(spark, base_dir), f"{run}/store", f"{run}/checkpoint", ttl)
    return events.live_periods(spark, f"{run}/store", ttl)


def live_raid_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announce every raid in the stream with its size and the audience that it found."""
    run = run_folder(spark, "raid-alerts")
    events.raid_ingest(_records(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return events.raid_alerts(spark, f"{run}/store")


def activity_to_date_job(spark: SparkSession, base_dir: str, today: date | None = None) -> DataFrame:
    """Messages and chatters per channel and day: days before ``today`` from the chat log, the others from the stream.
    ``today`` defaults to the latest day in the stream."""
    run = run_folder(spark, "activity")
    events.day_ingest(_records(spark, base_dir), f"{run}/store", f"{run}/checkpoint")
    return activity_to_date(read_table(spark, base_dir, "chat_log"), f"{run}/store", today)


def activity_to_date(chat: DataFrame, store: str, today: date | None = None) -> DataFrame:
    """The days of ``chat`` before ``today``, and those from then on out of the ``store`` that ``day_ingest`` fills. Both
    go through the same cleaning, so a day keeps its numbers when the chat log takes it over."""
    today, live = events.live_chat(chat.sparkSession, store, today)
    unscored = lambda rows: gold.fact_message(silver.silver_rows(rows).withColumn("sentiment_score", F.lit(None).cast("double")))
    finished = unscored(chat)
    if today:
        finished = finished.where(F.col("date_key") < F.lit(today))
    return active.activity(finished, "batch").unionByName(active.activity(unscored(live), "live"))
