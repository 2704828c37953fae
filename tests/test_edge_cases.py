"""Hand-written edge rows for keys, Gold, reports, the live store and heartbeats."""

from __future__ import annotations

import base64
from collections import Counter
import json
import datetime as dt

from pyspark.sql import functions as F

from chatlens.functions import keys as K
from chatlens.operators import gold, heartbeats, live_store, live_views, records, reports, silver
from chatlens.schemas import CHAT_SCHEMA, METRIC_ITEM_SCHEMA, STREAM_RECORD_SCHEMA, VIEWER_SCHEMA


def test_pseudonym_and_dates(spark):
    df = spark.createDataFrame([("42", 1781222399.999), (None, 1781222400.0)], "u string, ts double")
    rows = df.select(K.pseudonymize(F.col("u")).alias("k"), K.epoch_to_date(F.col("ts")).alias("d")).collect()
    assert rows[0]["k"] == "cca36fc48c64" and rows[1]["k"] is None
    assert rows[0]["d"] == dt.date(2026, 6, 11) and rows[1]["d"] == dt.date(2026, 6, 12)


def test_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        d = spark.range(1).select(K.epoch_to_date(F.lit(1781222400.0)).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2026, 6, 12)


def test_raid_sizes(spark):
    payloads = ['{"viewerCount": 36}', '{"viewerCount": "36"}', '{"viewerCount": "-3"}', '{"viewerCount": "3.5"}',
                '{"viewerCount": "n/a"}', '{"viewerCount": "99999999999"}', '{}', '{"viewerCount": " 42"}',
                '{"viewerCount": null}', "not json", None]
    df = spark.createDataFrame([(p,) for p in payloads], "e string")
    got = [r["v"] for r in df.select(K.raid_viewers(F.col("e")).alias("v")).collect()]
    assert got == [36, 36] + [None] * 9


def _chat_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(ts=1.0, channel="a", room_id=1, msg_type="chat", user_id="u", display_name="d", text="hi",
                    emotes="", is_sub=False, is_mod=False, bits=0, event_info="{}")
        base.update(r)
        full.append(tuple(base[f.name] for f in CHAT_SCHEMA.fields))
    return spark.createDataFrame(full, CHAT_SCHEMA).withColumn("sentiment_score", F.lit(0.0))


def test_facts_split_typed_rows(spark):
    chat = _chat_rows(spark, [
        dict(ts=1.0, msg_type=None), dict(ts=2.0, emotes=None), dict(ts=3.0, msg_type="sub"),
        dict(ts=4.0, msg_type=""), dict(ts=5.0, msg_type="cheer", text="")])
    s = silver.silver_chat(chat)
    fm = gold.fact_message(s).collect()
    fe = gold.fact_event(s).collect()
    assert sorted(r["ts"] for r in fm) == [2.0, 5.0]
    assert [r["has_emote"] for r in fm if r["ts"] == 2.0] == [None]
    assert sorted(r["event_type"] for r in fe) == ["", "sub"]


def test_sunday_is_zero(spark):
    chat = _chat_rows(spark, [dict(ts=1781395200.0)])  # 2026-06-14, a Sunday
    assert gold.dim_date(silver.silver_chat(chat)).first()["dow"] == 0


def test_kpis_on_empty_input(spark):
    empty = _chat_rows(spark, []).where("false")
    s = silver.silver_chat(empty)
    row = reports.report_kpis(gold.fact_message(s), gold.fact_event(s), gold.dim_user(s),
                              gold.dim_channel(s), gold.dim_date(s)).collect()
    assert len(row) == 1 and all(v == 0 for v in row[0])


def test_revenue_counts_zero_for_other_events(spark):
    s = silver.silver_chat(_chat_rows(spark, [dict(msg_type="announcement")]))
    row = reports.report_revenue(gold.fact_event(s), gold.dim_channel(s)).collect()
    assert [(r["channel"], r["subs"], r["resubs"], r["gifted"]) for r in row] == [("a", 0, 0, 0)]


def test_peak_ties_go_to_the_earlier_sample(spark):
    beats = spark.createDataFrame(
        [(2.0, "a", 10, "later", "t", ""), (1.0, "a", 10, "earlier", "t", ""), (0.5, "a", 5, "x", "t", ""),
         (1.0, None, 7, "g", "t", "")], VIEWER_SCHEMA)
    rows = {r["channel"]: r for r in reports.report_peak_viewers(gold.fact_viewer(silver.silver_viewers(beats))).collect()}
    assert rows["a"]["peak_viewers"] == 10 and rows["a"]["top_game"] == "earlier"
    assert rows[None]["top_game"] is None


def _items(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(write_seq=i, channel="a", window_ts=100, batch_id=i, count=1, sent_sum=0.0, avg_sentiment=0.0,
                    top_emote="", name=None, viewers=None, game=None, expire_at=1900)
        base.update(r)
        full.append(tuple(base[f.name] for f in METRIC_ITEM_SCHEMA.fields))
    return spark.createDataFrame(full, METRIC_ITEM_SCHEMA)


def test_chat_merge_adds_and_derives_mean(spark):
    items = _items(spark, [dict(count=1, sent_sum=1.0, top_emote="x"), dict(count=3, sent_sum=0.0, top_emote="y"),
                           dict(batch_id=1, count=3, sent_sum=0.0, top_emote="y")])  # a retried write
    row = live_store.merge_chat_items(items).first()
    assert (row["count"], row["avg_sentiment"], row["top_emote"]) == (4, 0.25, "y")


def test_recent_window_includes_both_ends(spark):
    items = _items(spark, [dict(window_ts=985, count=2), dict(window_ts=984, count=5), dict(window_ts=1000, count=1)])
    state = live_views.LiveState.from_items(items, now=1000)
    head = live_views.live_headline(state, live_views.live_channel_view(state, "all")).first()
    assert head["messages"] == 3 and head["rate"] == 0.2


def test_top_emotes_weigh_message_counts(spark):
    items = _items(spark, [dict(count=10, top_emote="LUL")])
    state = live_views.LiveState.from_items(items, now=100)
    row = live_views.live_top_emotes(state.items).first()
    assert (row["rank"], row["emote"], row["weight"], row["pct"]) == (1, "LUL", 10, 100)


def test_rate_series_drops_newest_bucket(spark):
    items = _items(spark, [dict(window_ts=0), dict(window_ts=30), dict(window_ts=45)])
    state = live_views.LiveState.from_items(items, now=45)
    got = sorted(r["bucket"] for r in live_views.live_rate_series(state.items).collect())
    assert got == [0, 30]


def test_staleness(spark):
    for age, stale in [(30, False), (31, True)]:
        state = live_views.LiveState.from_items(_items(spark, [dict(window_ts=1000 - age)]), now=1000)
        assert live_views.live_staleness(state).first()["is_stale"] is stale
    empty = live_views.LiveState.from_items(_items(spark, []).where("false"), now=1000)
    row = live_views.live_staleness(empty).first()
    assert row["latest"] is None and row["is_stale"] is True


def _record(obj) -> str:
    return base64.b64encode(json.dumps(obj).encode("utf-8")).decode("ascii")


def test_routing_and_decoding(spark):
    now = dt.datetime(2026, 1, 1)
    rows = [
        ("1", "s", now, "k", _record({"ts": 1.5, "channel": "a", "viewer_count": 5, "msg_type": ""})),
        ("2", "s", now, "k", _record({"ts": 1.5, "channel": "a", "viewer_count": 5, "msg_type": "chat"})),
        ("3", "s", now, "k", _record({"ts": 1.5, "channel": "", "text": "hi"})),
        ("4", "s", now, "k", _record({"ts": 1.5, "channel": "a", "viewer_count": None})),
        ("5", "s", now, "k", _record(["chat"])),
        ("6", "s", now, "k", "%%not-base64%%"),
        ("7", "s", now, "k", base64.b64encode(b"\xff\xfe{}").decode()),
        ("1", "s", now, "k", _record({"ts": 1.5, "channel": "a", "viewer_count": 5, "msg_type": ""})),
    ]
    df = spark.createDataFrame(rows, STREAM_RECORD_SCHEMA)
    got = {r["seq_no"]: (r["kind"], r["channel"]) for r in records.stream_route(df).collect()}
    assert got == {"1": ("viewers", "a"), "2": ("chat", "a"), "3": ("chat", "unknown")}


def test_interleave_round_robin(spark):
    beats = spark.createDataFrame(
        [(1.0, "a", 1, "g", "t", ""), (2.0, "a", 2, "g", "t", ""), (3.0, "a", 3, "g", "t", ""),
         (1.0, "b", 9, "g", "t", "")], VIEWER_SCHEMA)
    seq = heartbeats.sequence_heartbeats(beats)
    got = sorted((r["i"], r["channel"], r["pos"], r["new_ts"]) for r in heartbeats.interleave_heartbeats(seq).collect())
    assert got == [(0, "a", 0, 1781200000.0), (1, "b", 0, 1781200012.0), (2, "a", 1, 1781200024.0),
                   (3, "a", 2, 1781200036.0)]


def test_decoding_matches_plain_python(spark, odd_dir):
    import binascii

    from chatlens.tables import read_table

    raw = read_table(spark, odd_dir, "stream_records")
    expected = {}
    for r in raw.collect():
        try:
            text = base64.b64decode(r["data"], validate=True).decode("utf-8")
            obj = json.loads(text)
        except (binascii.Error, ValueError):
            continue
        if isinstance(obj, dict):
            expected[(r["shard_id"], r["seq_no"])] = text
    got = {(r["shard_id"], r["seq_no"]): r["record"] for r in records.decode_stream_records(raw).collect()}
    assert got == expected


def test_interleave_matches_plain_round_robin(spark, odd_dir):
    from chatlens.plans import heartbeats as H

    seq = H.sequence_heartbeats_job(spark, odd_dir).collect()
    sizes = Counter(r["channel"] for r in seq)
    order, rnd = [], 0
    while len(order) < len(seq):
        order += [(c, rnd) for c in sorted(sizes) if rnd < sizes[c]]
        rnd += 1
    got = {(r["i"], r["channel"], r["pos"]) for r in H.interleave_heartbeats_job(spark, odd_dir).collect()}
    assert got == {(i, c, p) for i, (c, p) in enumerate(order)}


def test_channel_selection_falls_back_to_all(spark):
    items = _items(spark, [dict(channel="a", count=2), dict(channel="b", count=3, window_ts=99)])
    state = live_views.LiveState.from_items(items, now=100)
    assert {r["channel"] for r in live_views.live_channel_view(state, "a").collect()} == {"a"}
    assert {r["channel"] for r in live_views.live_channel_view(state, "zzz").collect()} == {"a", "b"}
    assert {r["channel"] for r in live_views.live_channel_view(state, "A").collect()} == {"a", "b"}


def test_current_viewers_for_one_channel(spark):
    items = _items(spark, [
        dict(channel="#viewers#a", name="a", viewers=7, game=None, count=None, window_ts=90),
        dict(channel="#viewers#a", name="a", viewers=9, game="g", count=None, window_ts=95),
        dict(channel="#viewers#b", name="b", viewers=4, game="h", count=None, window_ts=96)])
    latest = live_views.live_latest_viewers(live_views.LiveState.from_items(items, now=100))
    assert tuple(live_views.live_current_viewers(latest, "all").first()) == (13, None)
    assert tuple(live_views.live_current_viewers(latest, "a").first()) == (9, "g")
    assert tuple(live_views.live_current_viewers(latest, "c").first()) == (0, None)
    ranking = [(r["channel"], r["pct"]) for r in live_views.live_viewer_ranking(latest).collect()]
    assert ranking == [("a", 100), ("b", 44)]


def test_arrival_clock_keys_by_acceptance_time(spark):
    rec = _record({"ts": 1.5, "channel": "a", "text": "hi"})
    df = spark.createDataFrame([("1", "s", dt.datetime(2026, 1, 1, 0, 0, 7), "k", rec)], STREAM_RECORD_SCHEMA)
    decoded = records.decode_stream_records(df)
    assert records.route(decoded).first()["window_ts"] == 1
    assert records.route(decoded, clock="arrival").first()["window_ts"] == 1767225607


def test_text_around_a_json_object_is_not_one(spark):
    from chatlens.functions.json_text import is_json_object
    from chatlens.functions.keys import raid_viewers

    cases = {'{"viewerCount": 36}': True, ' {"viewerCount": 36} ': True, "{'viewerCount': 36}": False,
             '{"viewerCount": 36} xyz': False, '{"viewerCount": 36}}': False, '{"viewerCount": 36},{}': False,
             '[{"viewerCount": 36}]': False, "": False, None: False, '{"viewerCount": 3': False}
    df = spark.createDataFrame([(x,) for x in cases], "x string")
    got = df.select("x", is_json_object(F.col("x")), raid_viewers(F.col("x"))).collect()
    assert {r[0]: r[1] for r in got} == cases
    assert all(r[2] == (36 if r[1] else None) for r in got)


def test_padded_emote_offsets(spark):
    from chatlens.functions.emotes import emote_names

    df = spark.createDataFrame([("KEKW", "25:0000000000000-3"), ("KEKW", "25:0-0000000000000003"), ("KEKW", "1:9999999999999-3")], "t string, e string")
    assert [r[0] for r in df.select(emote_names(F.col("t"), F.col("e"))).collect()] == [["KEKW"], ["KEKW"], [""]]
