"""Single values that the reports build on: message facts, replaced datasets, and replay order."""

from __future__ import annotations

import json
import os
import tempfile
from itertools import groupby

from pyspark.sql import functions as F

from chatlens.operators import reports
from chatlens.plans import batch, warehouse
from tests.compare import duck


def test_scoring_again_replaces_the_stored_rows(spark, odd_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="scored-"), "chat")
    spark.range(5).withColumnRenamed("id", "stale").write.parquet(target)
    batch.score_chat_files(spark, odd_dir, target)
    stored = spark.read.option("mergeSchema", "true").parquet(target)
    assert "stale" not in stored.columns
    assert [(stored.count(),)] == duck(odd_dir, "SELECT count(*) FROM chat_log")[1]


def test_replay_numbers_follow_time(spark, odd_dir):
    rows = batch.stream_replay_encode_job(spark, odd_dir).select("key", "seq", "value").collect()
    for _, messages in groupby(sorted(rows, key=lambda r: (r["key"], r["seq"])), key=lambda r: r["key"]):
        times = [json.loads(m["value"])["ts"] for m in messages]
        assert times == sorted(times)


def test_text_counts_half_beside_emotes_that_have_a_score(spark, odd_dir):
    rows = warehouse.blend_sentiment_job(spark, odd_dir).select("emote_score", "text_weight").distinct().collect()
    assert {(r["emote_score"] is None, r["text_weight"]) for r in rows} == {(True, 1.0), (False, 0.5)}


def test_users_of_channels_that_share_keys_count_once(spark):
    """Every key has many names and every name many keys; one name and one user are null."""
    names = {k: {(k * 7 + i) % 150 or None for i in range(100)} for k in range(1, 6)}
    wrote = {(k, (u % 37) or None) for u in range(400) for k in range(1, 6) if (u + k) % 3}
    dim = spark.createDataFrame([(k, None if n is None else f"c{n}") for k in names for n in names[k]], "channel_key long, channel_name string")
    rows = [(k, None if u is None else f"u{u}", k == 2, 0.5) for k, u in wrote for _ in range(2)]
    fact = spark.createDataFrame(rows, "channel_key long, user_key string, is_sub boolean, sentiment_score double")
    found = {r.channel: (r.messages, r.dau) for r in reports.report_by_channel(fact, dim).collect()}
    of = lambda n: [(k, u) for k, u in wrote if n in names[k]]
    assert found == {None if n is None else f"c{n}": (2 * len(of(n)), len({u for _, u in of(n)} - {None}))
                     for n in set().union(*names.values())}
    # The users' names are told as the bits of a few numbers, not one by one.
    named = dim.select("channel_key", F.abs(F.hash("channel_name") % 150).cast("long").alias("name_no"))
    assert reports._users_by_name(fact, named).agg(F.max("users")).first()[0] <= 36
