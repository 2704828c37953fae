"""The warehouse day by day: new days are loaded, and users erased, without rebuilding the other days.

Silver and the facts are stored in one folder per UTC day, so a load replaces the folders of its own days
and touches no others. All copies of a message have the same time, hence the same day, so deduplicating a
day at a time gives the same rows as deduplicating everything. Dimensions are merged: new keys are added,
and what is known of a user is combined with what the day adds.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.functions import keys as K
from chatlens.functions.polarity import Lexicons
from chatlens.operators import active, gold, scoring, silver
from chatlens.plans.warehouse import Warehouse, build_warehouse, load_inputs
from chatlens.schemas import SCORED_CHAT_SCHEMA, VIEWER_SCHEMA
from chatlens.session import run_folder, stage_parquet

#: The column that names the day, for tables stored by day.
DAY_OF = {"chat_scored": "dt", "silver_chat": "dt", "silver_viewers": "dt",
          "fact_message": "date_key", "fact_event": "date_key", "fact_viewer": "date_key"}
CHAT_DIMENSIONS = {"dim_channel": gold.dim_channel, "dim_date": gold.dim_date, "dim_user": gold.dim_user}
EPOCH = date(1970, 1, 1)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


@cache
def _schemas() -> dict[str, T.StructType]:
    """The columns of each table, taken once from a warehouse over no rows."""
    spark = SparkSession.active()
    chat = spark.createDataFrame([], SCORED_CHAT_SCHEMA)
    shape = build_warehouse(chat, spark.createDataFrame([], VIEWER_SCHEMA), None)
    return {name: getattr(shape, name).schema for name in Warehouse.TABLES} | {
        "chat_scored": T.StructType(SCORED_CHAT_SCHEMA.fields + [T.StructField("dt", T.DateType())])}


def stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables stored by day under ``root``, by name; a table that is not there yet has no rows."""
    jvm, found = spark._jvm, {}
    files = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for name, schema in _schemas().items():
        found[name] = (spark.read.schema(schema).parquet(_path(root, name)).select(*schema.names)
                       if files.exists(jvm.org.apache.hadoop.fs.Path(_path(root, name))) else spark.createDataFrame([], schema))
    return found


def _store_days(rows: DataFrame, root: str, name: str) -> None:
    """Replaces the stored days that ``rows`` holds; all other days keep their files."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY_OF[name]).parquet(_path(root, name))


def _clear_days(table: DataFrame, root: str, name: str, days: Iterable[date]) -> None:
    """Leaves no rows in the stored folders of ``days``."""
    for day in days:
        table.drop(DAY_OF[name]).limit(0).write.mode("overwrite").parquet(f"{_path(root, name)}/{DAY_OF[name]}={day}")


def _replace(rows: DataFrame, root: str, name: str) -> None:
    """Replaces a whole table by rows that may come from the table itself."""
    stage_parquet(rows, name).write.mode("overwrite").parquet(_path(root, name))


def _merged_users(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("user_key").agg(
        F.bool_or("ever_sub").alias("ever_sub"), F.min("first_seen").alias("first_seen"))


def load_days(spark: SparkSession, root: str, chat: DataFrame, viewers: DataFrame, lex: Lexicons | None,
              days: list[date]) -> None:
    """Loads ``days`` from raw chat (or scored chat, without ``lex``) and heartbeats into the nine tables under
    ``root``. Rows of other days are not read. Days that are loaded again replace what was stored of them; the
    dimensions are then derived from the stored Silver rows, so corrected days leave nothing behind. A load
    that broke off is mended by repeating it."""
    wanted = _on_days(F.col("ts"), days)
    before = stored(spark, root)
    again = any(not before[name].where(F.col("dt").isin(days)).isEmpty() for name in ("silver_chat", "silver_viewers"))
    if again:
        for name in DAY_OF.keys() & set(Warehouse.TABLES):
            _clear_days(before[name], root, name, days)
    _store_days(silver.silver_chat(chat.where(wanted), lex), root, "silver_chat")
    _store_days(silver.silver_viewers(viewers.where(wanted)), root, "silver_viewers")
    now = stored(spark, root)
    silver_chat, silver_viewers = (now[name].where(F.col("dt").isin(days)) for name in ("silver_chat", "silver_viewers"))
    _store_days(gold.fact_message(silver_chat), root, "fact_message")
    _store_days(gold.fact_event(silver_chat), root, "fact_event")
    _store_days(gold.fact_viewer(silver_viewers), root, "fact_viewer")
    if again:
        for name, build in CHAT_DIMENSIONS.items():
            _replace(build(now["silver_chat"]), root, name)
        _replace(gold.dim_game(now["silver_viewers"]), root, "dim_game")
        return
    _replace(_merged_users(before["dim_user"], gold.dim_user(silver_chat)), root, "dim_user")
    for name, rows in (("dim_channel", gold.dim_channel(silver_chat)), ("dim_date", gold.dim_date(silver_chat)),
                       ("dim_game", gold.dim_game(silver_viewers))):
        rows.subtract(before[name]).coalesce(1).write.mode("append").parquet(_path(root, name))


def _on_days(ts: Column, days: list[date]) -> Column:
    """Whether epoch seconds fall on one of ``days``; neighbouring days become one range, which the scan can use."""
    found, ranges = sorted({(d - EPOCH).days for d in days}), []
    for day in found:
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + 1
        else:
            ranges.append([day, day + 1])
    return reduce(Column.__or__, [(ts >= a * 86400.0) & (ts < b * 86400.0) for a, b in ranges], F.lit(False))


def days_of(*frames: DataFrame) -> list[date]:
    """The UTC days on which the frames have rows, in order."""
    days = reduce(DataFrame.union, [df.select(K.epoch_to_date(F.col("ts")).alias("dt")) for df in frames]).distinct()
    return sorted(r["dt"] for r in days.collect())


def load_summary(spark: SparkSession, root: str, days: list[date]) -> DataFrame:
    """Per day: its rows in Silver and the facts, and the users and channel names seen for the first time."""
    tables = stored(spark, root)
    first_names = tables["silver_chat"].where("room_id > 0").groupBy("room_id", "channel").agg(F.min("dt").alias("dt"))
    counted = {"silver_rows": (tables["silver_chat"], "dt"), "messages": (tables["fact_message"], "date_key"),
               "events": (tables["fact_event"], "date_key"), "samples": (tables["fact_viewer"], "date_key"),
               "new_users": (tables["dim_user"], "first_seen"), "new_channels": (first_names, "dt")}
    parts = [df.groupBy(F.col(day).alias("dt")).agg(F.count(F.lit(1)).alias("n")).withColumn("what", F.lit(name))
             for name, (df, day) in counted.items()]
    listed = spark.createDataFrame([(d,) for d in days], "dt date")
    found = reduce(DataFrame.union, parts).groupBy("dt").pivot("what", list(counted)).agg(F.sum("n"))
    return listed.join(found, "dt", "left").select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counted])


def incremental_warehouse_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the warehouse one day after the other, and count what each day has brought."""
    inputs = load_inputs(spark, base_dir)
    root, days = run_folder(spark, "daily"), days_of(inputs.chat, inputs.viewers)
    for day in days:
        load_days(spark, root, inputs.chat, inputs.viewers, inputs.lex, [day])
    return load_summary(spark, root, days)


def active_chatters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store who wrote in each channel per day, and count daily, weekly and monthly chatters from that."""
    inputs, path = load_inputs(spark, base_dir, with_lexicons=False), run_folder(spark, "chatters")
    rows = silver.silver_rows(inputs.chat).withColumn("sentiment_score", F.lit(None).cast("double"))
    active.chatters_by_day(gold.fact_message(rows)).write.partitionBy("date_key").parquet(path)
    return active.active_chatters(spark.read.schema("channel_key long, user_key string, date_key date").parquet(path))


# --- Erasing users ------------------------------------------------------------------------

ERASED_BY_DEFAULT = ("900000001", "900000002")
CHAT_TABLES = ("chat_scored", "silver_chat", "dim_channel", "dim_user", "dim_date", "fact_message", "fact_event")


def _erase_days(table: DataFrame, root: str, name: str, gone: Column) -> list[date]:
    """Rewrites the days of a table on which a row is ``gone``, without those rows, and returns these days."""
    day = DAY_OF[name]
    days = [r[0] for r in table.where(gone).select(day).distinct().collect()]
    if days:
        kept = stage_parquet(table.where(F.col(day).isin(days) & ~F.coalesce(gone, F.lit(False))), name)
        _store_days(kept, root, name)
        _clear_days(table, root, name, set(days) - {r[0] for r in kept.select(day).distinct().collect()})
    return days


def erase_users(spark: SparkSession, root: str, ids: tuple[str, ...] = ERASED_BY_DEFAULT, salt: str = K.DEFAULT_SALT) -> None:
    """Erases the users with these ids from the tables under ``root``: scored and Silver chat, the message and event
    facts, and channels, users and days that only they are known from. Only days on which they wrote are
    written again; the files of other days stay as they are. Rows without a user stay."""
    tables = stored(spark, root)
    keys = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id string").select(K.pseudonymize(F.col("id"), salt)).collect()]
    _erase_days(tables["chat_scored"], root, "chat_scored", F.col("user_id").isin(*ids))
    for name in ("fact_message", "fact_event"):
        _erase_days(tables[name], root, name, F.col("user_key").isin(keys))
    # The user dimension is written last, so a run that broke off finds the user there and mends the others.
    held = not tables["dim_user"].where(F.col("user_key").isin(keys)).isEmpty()
    if _erase_days(tables["silver_chat"], root, "silver_chat", F.col("user_key").isin(keys)) or held:
        for name, build in CHAT_DIMENSIONS.items():
            _replace(build(stored(spark, root)["silver_chat"]), root, name)


def row_counts(spark: SparkSession, root: str, names: tuple[str, ...] = CHAT_TABLES) -> dict[str, int]:
    """The number of stored rows of each table."""
    tables = stored(spark, root)
    return {name: tables[name].count() for name in names}


def erase_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store scored chat and the warehouse, erase two users, and count the rows before and after."""
    inputs, root = load_inputs(spark, base_dir), run_folder(spark, "erasure")
    _store_days(scoring.score_chat(inputs.chat, inputs.lex).withColumn("dt", K.epoch_to_date(F.col("ts"))), root, "chat_scored")
    scored = stored(spark, root)["chat_scored"].drop("dt")
    load_days(spark, root, scored, inputs.viewers, None, days_of(inputs.chat))
    before = row_counts(spark, root)
    erase_users(spark, root)
    after = row_counts(spark, root)
    return spark.createDataFrame([(name, before[name], after[name]) for name in CHAT_TABLES],
                                 "table_name string, rows_before long, rows_after long")
