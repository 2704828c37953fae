"""Files in and out: Bronze landing, JSON-lines readers, the external table, ordered JSON lines,
keyed stream messages and the nightly build's publishing gate."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from chatlens.operators import quality
from chatlens.plans import batch
from chatlens.schemas import CHAT_COLUMNS, VIEWER_SCHEMA
from chatlens.sources import landing

# Made-up chat and heartbeat records for the test.
CHAT = {"ts": 1.5, "channel": "a", "room_id": 7, "msg_type": "raid", "user_id": "42", "display_name": "d",
        "text": "héllo 🔴", "emotes": "", "is_sub": True, "is_mod": False, "bits": 0,
        "event_info": {"viewerCount": 12, "nested": [1, 2]}}
BEAT = {"ts": 2.0, "channel": "a", "viewer_count": 5, "game": "Pokémon", "title": "t", "started_at": "x"}


def _landing(root: str) -> dict[str, list[str]]:
    files = {
        "2026-05-04/n0/chat_20260504_0100.jsonl": [json.dumps(CHAT), "", "   ", '{"ts": 1', '["chat"]',
                                                   json.dumps(dict(CHAT, reply_parent_msg_id="p1"), ensure_ascii=False)],
        "2026-05-04/n0/late/chat_20260504_0000.jsonl": [json.dumps(dict(CHAT, ts=0.5, event_info=None))],
        "2026-05-04/n0/chat_20260504_0200.jsonl.tmp": [json.dumps(CHAT)],
        "2026-05-04/n0/CHAT_20260504_0300.jsonl": [json.dumps(CHAT)],
        "2026-05-04/n0/viewers_20260504_0059.jsonl": [json.dumps(BEAT), "nope"],
        "2026-05-04/n0/viewers_demo.jsonl": [json.dumps(BEAT)],
        "README.txt": ["do not edit"],
    }
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return files


def test_land_bronze_copies_only_landed_files(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    files = _landing(root)
    bronze = os.path.join(tempfile.mkdtemp(prefix="bronze-"), "bronze")
    copied = {r["path"] for r in landing.land_bronze(spark, root, bronze).collect()}
    expected = {p for p in files if os.path.basename(p).startswith(("chat_", "viewers_")) and p.endswith(".jsonl")}
    assert copied == expected
    for rel in expected:
        with open(os.path.join(root, rel), "rb") as a, open(os.path.join(bronze, rel), "rb") as b:
            assert a.read() == b.read()
    lines = landing.file_lines(spark, bronze).collect()
    assert len(lines) == sum(len(files[p]) for p in expected)


def test_readers_skip_bad_lines_and_keep_payload_text(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _landing(root)
    chat = landing.read_chat_jsonl(spark, root).collect()
    assert len(chat) == 3
    first = [r for r in chat if r["ts"] == 1.5 and r["reply_parent_msg_id"] is None][0]
    assert json.loads(first["event_info"]) == CHAT["event_info"] and first["text"] == "héllo 🔴"
    assert {r["reply_parent_msg_id"] for r in chat} == {None, "p1"}
    assert [r["event_info"] for r in chat if r["ts"] == 0.5] == [None]
    beats = landing.read_viewers_jsonl(spark, root).collect()
    assert len(beats) == 1 and beats[0]["game"] == "Pokémon"
    inferred = landing.read_chat_jsonl_inferred(spark, root)
    assert "reply_parent_msg_id" in inferred.columns and inferred.count() == 3


def test_external_table_sees_new_files(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _landing(root)
    landing.register_bronze_chat(spark, root, "bronze_chat_test")
    assert landing.scan_bronze_chat(spark, "bronze_chat_test").count() == 3
    with open(os.path.join(root, "chat_20260505_0000.jsonl"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps(CHAT) + "\n")
    scanned = landing.scan_bronze_chat(spark, "bronze_chat_test")
    assert scanned.count() == 4 and scanned.columns == CHAT_COLUMNS


def test_nightly_build_gates_the_snapshot(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="nightly-")
    checks, published = batch.nightly_warehouse_build(spark, odd_dir, root)
    assert not published and not os.path.exists(os.path.join(root, "snapshot"))
    assert checks.count() == 8 and checks.where(~F.col("passed")).count() > 0
    try:
        quality.assert_passed(checks)
        raise AssertionError("expected the gate to refuse")
    except quality.QualityGateError:
        pass


def test_nightly_build_publishes_clean_data(spark):
    from chatlens.schemas import CHAT_SCHEMA, EMOTE_LEXICON_SCHEMA, WORD_LEXICON_SCHEMA

    base = tempfile.mkdtemp(prefix="clean-")
    # Made-up clean chat: valid room ids, one name per room, typed rows only.
    chat = [
        (1.0e9, "alpha", 1, "chat", "u1", "d1", "good game", "", True, False, 0, "{}"),
        (1.0e9 + 1, "alpha", 1, "cheer", "u2", "d2", "héllo", "", False, False, 50, "{}"),
        (1.0e9 + 2, "beta", 2, "raid", "u1", "d1", "", "", False, False, 0, '{"viewerCount": 12}'),
        (1.0e9 + 3, "beta", 2, "sub", "u3", "d3", "", None, None, False, 0, "{}"),
    ]
    spark.createDataFrame(chat, CHAT_SCHEMA).write.parquet(f"{base}/chat_log.parquet")
    spark.createDataFrame([(1.0e9, "alpha", 10, "Pokémon", "t", "s"), (1.0e9, "beta", 5, None, "t", "s")],
                          VIEWER_SCHEMA).write.parquet(f"{base}/viewer_beats.parquet")
    spark.createDataFrame([("good", 2.0, "word")], WORD_LEXICON_SCHEMA).write.parquet(f"{base}/word_lexicon.parquet")
    spark.createDataFrame([("Kappa", 0.1, "1")], EMOTE_LEXICON_SCHEMA).write.parquet(f"{base}/emote_lexicon.parquet")
    root = tempfile.mkdtemp(prefix="nightly-")
    checks, published = batch.nightly_warehouse_build(spark, base, root)
    assert checks.where(~F.col("passed")).count() == 0 and published
    files = [f for f in os.listdir(os.path.join(root, "snapshot")) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(root, "snapshot", files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert doc["kpis"] == {"msgs": 2, "users": 3, "channels": 2, "days": 1, "raids": 1, "bits": 50}
    assert [r["channel"] for r in doc["by_channel"]] == ["alpha"]
    assert doc["raids"] == [{"channel": "beta", "viewers": 12}]
    assert {"channel": "beta", "peak": 5, "game": None} in doc["viewers"]
    assert "Pokémon" in lines[0]


def test_hidden_folders_and_large_files(spark, tmp_path):
    """Made-up files: one in folders that Spark skips by itself, and one that several tasks read."""
    lines = [json.dumps({"ts": i, "channel": "c" * (i % 50), "text": "x"}) if i % 7 else "" for i in range(3000)]
    for folder, part in (("day/_late", lines[:5]), ("day/.node/deep", lines[5:9]), ("day", lines)):
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / folder / "chat_1.jsonl").write_text("\n".join(part) + "\n")
    root, before = str(tmp_path / "in"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        landed = {(r["path"], r["bytes"]) for r in landing.land_bronze(spark, root, str(tmp_path / "out")).collect()}
        assert landed == {(f"{d}/chat_1.jsonl", os.path.getsize(f"{root}/{d}/chat_1.jsonl")) for d in ("day", "day/_late", "day/.node/deep")}
        found = landing.file_lines(spark, str(tmp_path / "out"))
        assert found.rdd.getNumPartitions() > 1
        want = [("day", lines), ("day/_late", lines[:5]), ("day/.node/deep", lines[5:9])]
        assert sorted(map(tuple, found.collect())) == sorted((f"{d}/chat_1.jsonl", i, x) for d, part in want for i, x in enumerate(part, 1))
        records = sum(bool(x) for _, part in want for x in part)
        assert landing.read_chat_jsonl(spark, root).count() == records
        landing.register_bronze_chat(spark, root, "bronze_hidden")
        assert landing.scan_bronze_chat(spark, "bronze_hidden").count() == records
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
