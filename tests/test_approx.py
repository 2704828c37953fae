"""Approximate reports checked against exact brute-force answers on the dirty dataset."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chatlens.functions.emotes import emote_names
from chatlens.operators import reports
from chatlens.plans import warehouse
from chatlens.tables import read_table


def test_channel_users_within_bound(spark, odd_dir):
    w = warehouse.shared(spark, odd_dir)
    joined = w.fact_message.join(w.dim_channel, "channel_key")
    exact = defaultdict(set)
    counts = Counter()
    for r in joined.select("date_key", "channel_name", "user_key").collect():
        counts[(r[0], r[1])] += 1
        if r[2] is not None:
            exact[(r[0], r[1])].add(r[2])
    got = {(r["date_key"], r["channel"]): r for r in reports.approx_channel_users(w.fact_message, w.dim_channel).collect()}
    assert set(got) == set(counts)
    misses = 0
    for key, row in got.items():
        assert row["messages"] == counts[key]
        true = len(exact[key])
        if abs(row["users"] - true) > 0.05 * max(true, 1):
            misses += 1
    assert misses <= 0.05 * len(got)


def test_viewer_quantiles_rank_bound(spark, odd_dir):
    beats = read_table(spark, odd_dir, "viewer_beats")
    values = defaultdict(list)
    for r in beats.where("viewer_count is not null").select("channel", "viewer_count").collect():
        values[r[0]].append(r[1])
    got = {r["channel"]: r for r in reports.approx_viewer_quantiles(beats).collect()}
    assert set(got) == set(values)
    for ch, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ch]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[ch][col]
            assert v in vals
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_emotes_are_exact(spark, odd_dir):
    chat = read_table(spark, odd_dir, "chat_log")
    uses = defaultdict(Counter)
    for r in chat.select("channel", emote_names(F.col("text"), F.col("emotes")).alias("names")).collect():
        uses[r["channel"]].update(filter(None, r["names"]))
    want = set()
    for ch, c in uses.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(ch, i + 1, name, n) for i, (name, n) in enumerate(ranked)}
    got = {(r["channel"], r["rank"], r["emote"], r["uses"]) for r in reports.top_emotes(chat, 10).collect()}
    assert got == want
