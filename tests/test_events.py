"""Live periods, raid alerts and the running day: the same however records are split into micro-batches, and after a
restart. Records and samples that a test lists itself are made up."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from chatlens.operators import records_sql
from chatlens.operators.asof import known_at
from chatlens.operators.audience import busiest_moments
from chatlens.schemas import STREAM_RECORD_SCHEMA
from chatlens.streaming import events

JOBS = {"periods": (events.period_ingest, events.live_periods, records_sql.LIVE_PERIODS_SQL),
        "raids": (events.raid_ingest, events.raid_alerts, records_sql.RAID_ALERTS_SQL)}


def test_known_at_equals_brute_force(spark):
    """Keys with many slots, times on slot borders, ties, null keys and null values."""
    dice = random.Random(5)
    key = lambda: dice.choice(["a", "a", "b", None])
    facts = [(key(), dice.randrange(60) / 2, dice.choice([None, *range(9)])) for _ in range(60)]
    asked = [(i, key(), dice.randrange(-4, 70) / 2) for i in range(120)]
    found = known_at(spark.createDataFrame(asked, "id int, key string, at double"),
                     spark.createDataFrame(facts, "key string, at double, value int"), 5)
    want = {i: max((v for f, t, v in facts if k is not None and f == k and t <= at and v is not None), default=None)
            for i, k, at in asked}
    assert {r["id"]: r["value"] for r in found.collect()} == want and found.count() == len(asked)


def test_moments_equal_brute_force(spark):
    """Moments that reach over the ends of slots and days."""
    dice = random.Random(7)
    said = [(dice.choice([82_000, 86_300, 90_000]) + dice.randrange(700_000) / 1000, dice.choice([1, 1, 2, 0]), dice.choice(["x", "y", "z", None]))
            for _ in range(300)]
    rows = spark.createDataFrame(said, "ts double, channel_key long, user_key string").withColumn(
        "date_key", F.timestamp_seconds("ts").cast("date"))
    want = {}
    for ts, channel, _ in said:
        start, day = round(ts * 1000), int(ts // 86400)
        users = [u for t, c, u in said if c == channel and start <= round(t * 1000) < start + 300_000]
        if channel and (len(users), -start) > want.get((day, channel), (0, 0))[:2]:
            want[day, channel] = (len(users), -start, len(set(users) - {None}))
    found = {((r["dt"] - date(1970, 1, 1)).days, r["channel_key"]): (r["messages"], -r["start_ms"], r["chatters"])
             for r in busiest_moments(rows).collect()}
    assert found == want
