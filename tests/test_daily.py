"""The warehouse day by day: equal to a full rebuild, harmless to repeat, and free of erased users."""

from __future__ import annotations

import glob
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from chatlens.operators import active, gold
from chatlens.plans import daily, daily_sql
from chatlens.plans.warehouse import Warehouse, build_warehouse, load_inputs
from chatlens.schemas import SCORED_CHAT_SCHEMA
from tests.compare import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("job, sql", [
    (daily.incremental_warehouse_load_job, daily_sql.INCREMENTAL_LOAD_SQL), (daily.erase_users_job, daily_sql.ERASE_USERS_SQL),
    (daily.active_chatters_job, daily_sql.ACTIVE_CHATTERS_SQL)], ids=["load", "erase", "active"])
def test_matches_reference(spark, odd_dir, job, sql):
    found = job(spark, odd_dir)
    columns, reference = duck(odd_dir, sql)
    assert found.columns == columns
    assert_same_rows(rows_of(found), reference)


def files_of(root):
    return {f for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def assert_equals_rebuild(spark, root, chat, viewers):
    stored, rebuilt = daily.stored(spark, root), build_warehouse(chat, viewers, None)
    for name in Warehouse.TABLES:
        assert stored[name].columns == getattr(rebuilt, name).columns
        assert_same_rows(rows_of(stored[name]), rows_of(getattr(rebuilt, name)), name)


def test_days_equal_a_rebuild_and_repeat_without_change(spark, odd_dir, tmp_path):
    """Also with a corrected day, which loses what only its first version knew."""
    inputs, root = load_inputs(spark, odd_dir, with_lexicons=False), str(tmp_path)
    chat = inputs.chat.withColumn("sentiment_score", F.lit(0.25)).cache()
    days = daily.days_of(chat, inputs.viewers)
    daily.load_days(spark, root, chat, inputs.viewers, None, days[:2])
    facts = {f for f in files_of(root) if "/fact_" in f or "/silver_" in f}
    for day in days[2:4]:
        daily.load_days(spark, root, chat, inputs.viewers, None, [day])
    assert facts < files_of(root)
    until = (days[3] - date(1970, 1, 1)).days * 86400 + 86400
    early = F.col("ts") < until
    assert_equals_rebuild(spark, root, chat.where(early), inputs.viewers.where(early))
    daily.load_days(spark, root, chat, inputs.viewers, None, [days[1]])
    assert_equals_rebuild(spark, root, chat.where(early), inputs.viewers.where(early))
    emptied = chat.where(early & (F.floor(F.col("ts") / 86400) != (days[1] - date(1970, 1, 1)).days))
    daily.load_days(spark, root, emptied, inputs.viewers, None, [days[1]])
    assert_equals_rebuild(spark, root, emptied, inputs.viewers.where(early))
    corrected = emptied.where(early & ((F.floor(F.col("ts") / 86400) != (days[2] - date(1970, 1, 1)).days) | (F.crc32("user_id") % 2 == 0)))
    daily.load_days(spark, root, corrected, inputs.viewers, None, [days[2]])
    assert_equals_rebuild(spark, root, corrected, inputs.viewers.where(early))


def test_erasing_leaves_other_days_alone(spark, tmp_path):
    """Made-up chat: one user wrote on two days, one of them alone."""
    day, root = 86400.0, str(tmp_path)
    rows = [(1 * day + 5, "a", 1, "chat", "7"), (1 * day + 6, "a", 1, "chat", "8"), (2 * day + 5, "b", 2, "raid", "7"),
            (3 * day + 5, "a", 1, "sub", "8"), (3 * day + 6, "a", 1, "chat", None)]
    chat = spark.createDataFrame([(t, c, r, m, u, u, f"mentions 7 at {t}", "", True, False, 0, None, 0.5) for t, c, r, m, u in rows],
                                 SCORED_CHAT_SCHEMA)
    viewers = spark.createDataFrame([], "ts double, channel string, viewer_count int, game string, title string, started_at string")
    chat.withColumn("dt", F.timestamp_seconds("ts").cast("date")).write.partitionBy("dt").parquet(f"{root}/chat_scored")
    daily.load_days(spark, root, chat, viewers, None, daily.days_of(chat))
    untouched = {f for f in files_of(root) if "1970-01-04" in f}
    for _ in range(2):
        daily.erase_users(spark, root, ("7", "absent"))
        assert_equals_rebuild(spark, root, chat.where("user_id is null or user_id <> '7'"), viewers)
        assert daily.stored(spark, root)["chat_scored"].where("user_id = '7'").isEmpty()
    assert untouched and untouched <= files_of(root)
    key = gold.K.pseudonymize(F.lit("7"))
    for name in ("silver_chat", "fact_message", "fact_event", "dim_user"):
        files = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(root, name))
        assert files.where(F.col("user_key") == key).isEmpty()


def test_any_range_of_days_equals_a_direct_count(spark):
    rows = [(date(2026, 1, 1 + d % 28), 1 + u % 2, f"u{u}") for u in range(25) for d in range(u, 80, u + 3)]
    days = spark.createDataFrame(rows, "date_key date, channel_key long, user_key string").distinct()
    for first, last in (("2026-01-03", "2026-01-09"), ("2026-01-01", "2026-01-28")):
        want = {c: len({u for d, k, u in rows if k == c and first <= str(d) <= last}) for c in (1, 2)}
        assert dict(map(tuple, active.chatters_between(days, first, last).collect())) == want
    three = active.active_chatters(days, {"three": 3})
    for r in three.collect():
        assert r["three"] == len({u for d, k, u in rows if k == r["channel_key"] and 0 <= (r["dt"] - d).days < 3})
