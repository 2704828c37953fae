"""Heartbeat demo preparation: sequence each listed channel's samples, interleave them
round-robin with evenly spaced new times, and profile each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.sequence import numbered

DEMO_BASE_TS = 1781200000
DEMO_GAP = 12


def sequence_heartbeats(beats: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Heartbeats of the listed channels (default: every non-null channel), with ``pos`` from 0
    in time order per channel (missing ts as 0, then count descending, then game).

    Also returns ``list_idx``, the channel's place in the list (sorted by name by default).
    """
    kept = beats.where(F.col("channel").isNotNull())
    if channels is not None:
        kept = kept.where(F.col("channel").isin(list(channels)))
    kept = kept.withColumn("_t", F.coalesce(F.col("ts"), F.lit(0.0)))
    seq = numbered(kept, [F.col("_t"), F.desc("viewer_count"), F.col("game")], by=["channel"], out="pos", start=0)
    if channels is None:
        idx = numbered(seq.select("channel").distinct(), [F.col("channel")], out="list_idx", start=0)
        idx = idx.withColumn("list_idx", F.col("list_idx").cast("int"))
    else:
        spark = beats.sparkSession
        idx = spark.createDataFrame([(c, i) for i, c in enumerate(channels)], "channel string, list_idx int")
    return seq.drop("_t").join(idx, "channel")


def interleave_heartbeats(seq: DataFrame, base: float = DEMO_BASE_TS, gap: float = DEMO_GAP) -> DataFrame:
    """Round-robin merge: round r takes ``pos = r`` from each channel in list order, skipping
    exhausted channels. Row i gets ``new_ts = base + gap * i`` (3 places).

    A row's place in that merge is its rank by (pos, list index): every row of an earlier
    round comes first, then the earlier-listed channels of the same round. So the index is a
    distributed global numbering, with no per-channel state attached to the rows.
    """
    mixed = numbered(seq, [F.col("pos"), F.col("list_idx")], out="i", start=0)
    return mixed.withColumn("new_ts", F.round(F.lit(float(base)) + F.lit(float(gap)) * F.col("i"), 3))


def heartbeat_profile(seq: DataFrame) -> DataFrame:
    """Per channel: samples, and the smallest and largest audience (nulls ignored)."""
    return seq.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("viewer_count").alias("min_viewers"),
        F.max("viewer_count").alias("max_viewers"))
