"""Streaming jobs about what happens on a channel: when it is live, who raids it, and how its day is going.

They keep their results in a store of additive partials like the other streams (see :mod:`chatlens.streaming.ingest`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions import keys as K
from chatlens.operators import records as R
from chatlens.operators.asof import known_at
from chatlens.schemas import CHAT_SCHEMA
from chatlens.streaming import ingest

SIGNS = ("channel string, slot long, first_ts long, last_ts long, messages long, samples long, peak_viewers int")
ALERTS = "shard_id string, seq_no string, channel string, ts double, raid_viewers int, viewers_before int"
AUDIENCES = "key string, at long, value struct<ts: double, viewers: int>"
#: Seconds by which one shard may be read later than another.
LAG = 3600
SECOND = 1_000_000  # in microseconds


# --- Live periods ------------------------------------------------------------------------------

def _signs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("channel", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("messages").alias("messages"),
        F.sum("samples").alias("samples"), F.max("peak_viewers").alias("peak_viewers"))


def live_signs(routed: DataFrame, ttl: int = ingest.TTL) -> DataFrame:
    """Signs of life of each channel, added up over slots of ``ttl`` seconds. Records of one slot are always less than
    ``ttl`` apart, so they belong to one period whatever else arrives."""
    beat = F.col("kind") == "viewers"
    return _signs(routed.select(
        "channel", F.floor(F.col("window_ts") / ttl).alias("slot"), F.col("window_ts").alias("first_ts"),
        F.col("window_ts").alias("last_ts"), (~beat).cast("long").alias("messages"), beat.cast("long").alias("samples"),
        F.when(beat, F.col("viewer_count")).alias("peak_viewers")))


def period_ingest(records: DataFrame, store: str, checkpoint: str, ttl: int = ingest.TTL, available_now: bool = True):
    """Keep each channel's signs of life. Read the store with the same ``ttl``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.write_partial(live_signs(R.route(R.decode(batch)), ttl), store, "signs", batch_id)

    return ingest.run(records, handle, store, checkpoint, available_now)


def live_periods(spark: SparkSession, store: str, ttl: int = ingest.TTL) -> DataFrame:
    """One row per period in which a channel was never silent for ``ttl`` seconds. A late record can join two periods,
    since they are only told apart here."""
    order = Window.partitionBy("channel").orderBy("slot")
    slots = _signs(ingest.read_partials(spark, store, "signs", SIGNS)).withColumn(
        "new", F.coalesce(F.col("first_ts") - F.lag("last_ts").over(order) >= ttl, F.lit(True)).cast("int"))
    periods = _signs(slots.withColumn("slot", F.sum("new").over(order)))
    return periods.select("channel", "first_ts", "last_ts", (F.col("last_ts") + ttl).alias("expire_at"), "messages",
                          "samples", "peak_viewers")


# --- Raid alerts -------------------------------------------------------------------------------

def raid_ingest(records: DataFrame, store: str, checkpoint: str, lag: int = LAG, available_now: bool = True):
    """Announce each raid once, with the audience that the channel was known to have when the raid arrived.

    Every micro-batch hands on the heartbeats that a later raid may still need: of those that arrived more than
    ``lag`` seconds before the newest only the latest of each channel, the others as they are. A raid that is
    read later than that may be announced without an audience.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = R.route(R.decode(batch)).withColumn("at", F.unix_micros("arrival_ts")).persist()
        before = ingest.read_partials(batch.sparkSession, store, "audiences", AUDIENCES).where(F.col("batch_id") == batch_id - 1)
        known = before.drop("batch_id").unionByName(routed.where("kind = 'viewers'").select(
            F.col("channel").alias("key"), "at", F.struct("ts", F.col("viewer_count").alias("viewers")).alias("value"))).persist()
        try:
            raids = routed.withColumn("r", F.from_json("record", "msg_type string, event_info string")).where(
                "kind = 'chat' and r.msg_type = 'raid'").select(
                F.col("channel").alias("key"), "at", "shard_id", "seq_no", "ts", K.raid_viewers(F.col("r.event_info")).alias("raid_viewers"))
            ingest.write_partial(known_at(raids, known, 3600 * SECOND).select(
                "shard_id", "seq_no", F.col("key").alias("channel"), "ts", "raid_viewers",
                F.col("value.viewers").alias("viewers_before")), store, "alerts", batch_id)
            recent = F.col("at") >= (known.agg(F.max("at")).first()[0] or 0) - lag * SECOND
            settled = known.where(~recent).groupBy("key").agg(F.max(F.struct("value", "at")).alias("m")).select("key", "m.at", "m.value")
            ingest.write_partial(known.where(recent).unionByName(settled), store, "audiences", batch_id)
            ingest.remove_partial(batch.sparkSession, store, "audiences", batch_id - 2)
        finally:
            known.unpersist()
            routed.unpersist()

    return ingest.run(records, handle, store, checkpoint, available_now)


def raid_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All raids announced so far."""
    return ingest.read_partials(spark, store, "alerts", ALERTS).drop("batch_id")


# --- The running day ---------------------------------------------------------------------------

def chat_rows(decoded: DataFrame) -> DataFrame:
    """Decoded chat records as raw chat. Those without a time are left out."""
    chat = R.route(decoded).where("kind = 'chat'").withColumn("r", F.from_json("record", CHAT_SCHEMA))
    return chat.where("r.ts is not null").select(*[
        F.col("channel") if c == "channel" else F.col(f"r.{c}").alias(c) for c in CHAT_SCHEMA.names])


def day_ingest(records: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Keep raw chat as the warehouse takes it, in folders by day, so that a day that the warehouse has taken over can be left unread."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = chat_rows(R.decode(batch)).withColumn("dt", K.epoch_to_date(F.col("ts")))
        ingest.write_partial(rows, store, "chat_rows", batch_id, by="dt")

    return ingest.run(records, handle, store, checkpoint, available_now)


def live_chat(spark: SparkSession, store: str, today: date | None = None) -> tuple[date | None, DataFrame]:
    """``today``, by default the latest day with chat in the store, and the raw chat from that day on."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHAT_SCHEMA) + ", dt date"
    rows = ingest.read_partials(spark, store, "chat_rows", schema)
    today = today or rows.agg(F.max("dt")).first()[0]
    return today, rows.where(F.col("dt") >= F.lit(today)).select(*CHAT_SCHEMA.names)
