"""Heartbeat demo jobs over landed heartbeat lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import heartbeats as H
from chatlens.session import run_folder
from chatlens.sources import landing, sinks
from chatlens.tables import read_table

DEMO_COLUMNS = ["seq", "ts", "channel", "viewer_count", "game", "title", "started_at"]


def landed_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats of the landed viewer files (demo output and bad lines skipped)."""
    return landing.parse_viewers(landing.viewer_file_lines(read_table(spark, base_dir, "landing_lines")))


def sequence_heartbeats_job(spark: SparkSession, base_dir: str, channels: list[str] | None = None) -> DataFrame:
    """Heartbeats of the listed channels, numbered per channel in time order."""
    seq = H.sequence_heartbeats(landed_heartbeats(spark, base_dir), channels)
    return seq.select("channel", "pos", "ts", "viewer_count", "game")


def interleave_heartbeats_job(spark: SparkSession, base_dir: str, channels: list[str] | None = None) -> DataFrame:
    """Round-robin merge of the sequenced heartbeats with new, evenly spaced times."""
    seq = H.sequence_heartbeats(landed_heartbeats(spark, base_dir), channels)
    return H.interleave_heartbeats(seq).select("i", "channel", "pos", "new_ts")


def heartbeat_profile_job(spark: SparkSession, base_dir: str, channels: list[str] | None = None) -> DataFrame:
    """Per listed channel: samples and the audience range."""
    return H.heartbeat_profile(H.sequence_heartbeats(landed_heartbeats(spark, base_dir), channels))


def viewer_demo_build(beats: DataFrame, out_dir: str, channels: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Sequence and interleave heartbeats, write them as JSON lines in ``seq`` order under
    ``out_dir``/demo, and the per-channel profile under ``out_dir``/profile.

    Returns (demo rows, profile)."""
    seq = H.sequence_heartbeats(beats, channels)
    mixed = H.interleave_heartbeats(seq).select(
        F.col("i").alias("seq"), F.col("new_ts").alias("ts"), "channel", "viewer_count", "game", "title", "started_at")
    sinks.write_jsonl(mixed, f"{out_dir}/demo", [F.col("seq")])
    profile = H.heartbeat_profile(seq)
    profile.write.mode("overwrite").json(f"{out_dir}/profile")
    return mixed, profile


def viewer_demo_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the heartbeat demo file and return its rows in order."""
    out = run_folder(spark, "viewer-demo")
    viewer_demo_build(landed_heartbeats(spark, base_dir), out)
    written = spark.read.schema(
        "seq long, ts double, channel string, viewer_count int, game string, title string, started_at string"
    ).json(f"{out}/demo")
    return written.select(*DEMO_COLUMNS)
