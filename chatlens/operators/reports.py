"""Dashboard reports over the star schema, and the per-channel scorecard.

Joins to ``dim_channel`` are plain equi-joins: the dimension is a few hundred rows, and
adaptive execution turns the join into a broadcast once it has measured the dimension, while
a dimension that turned out large would still take the sort-merge path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.numeric import ratio_half_up
from chatlens.operators.sequence import numbered


def _with_channel(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    return fact.join(dim_channel, "channel_key", "inner")


def report_kpis(fact_message: DataFrame, fact_event: DataFrame, dim_user: DataFrame,
                dim_channel: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: messages, users, channels, days, raids and cheer bits (0 on empty input).

    Each table contributes one partial row; the rows are stacked and summed, so every table
    is scanned once and no join is needed.
    """
    names = ["messages", "unique_users", "channels", "days", "raids", "cheer_bits"]
    parts = [
        fact_message.agg(F.count(F.lit(1)).alias("messages"),
                         F.sum("bits").cast("long").alias("cheer_bits")),
        dim_user.agg(F.count(F.lit(1)).alias("unique_users")),
        dim_channel.agg(F.count(F.lit(1)).alias("channels")),
        dim_date.agg(F.count(F.lit(1)).alias("days")),
        fact_event.agg(F.count_if(F.col("event_type") == "raid").alias("raids")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])


def _users_by_name(fact_message: DataFrame, named: DataFrame) -> DataFrame:
    """Distinct users of each channel name (``name_no``), from the names of each channel key.

    A user who wrote under several keys counts once for a name that they share. A few wrong names are enough for
    a key to have hundreds, so a user's names are not listed one by one: 64 names are the bits of one number.
    """
    bits = named.groupBy("channel_key", F.floor(F.col("name_no") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(name_no % 64))")).alias("bits"))
    keys = fact_message.where(F.col("user_key").isNotNull()).select("channel_key", "user_key").distinct()
    sets = _with_channel(keys, bits).groupBy("user_key", "word").agg(F.bit_or("bits").alias("bits"))
    each = sets.groupBy("word", "bits").agg(F.count(F.lit(1)).alias("n")).select(
        "word", "bits", "n", F.explode(F.array(*map(F.lit, range(64)))).alias("bit"))
    return each.where(F.expr("shiftright(bits, bit) & 1") == 1).groupBy(
        (F.col("word") * 64 + F.col("bit")).alias("name_no")).agg(F.sum("n").alias("users"))


def report_by_channel(fact_message: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Per channel name: messages, distinct users over all days, percent of messages from
    subscribers (1 place, half-up), mean score (3 places). Busiest first."""
    names = numbered(dim_channel.select("channel_name").distinct(), [F.col("channel_name")], out="name_no", start=0)
    named = dim_channel.join(names, dim_channel["channel_name"].eqNullSafe(names["channel_name"])).select("channel_key", "name_no")
    per_key = fact_message.groupBy("channel_key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_sub")).alias("subs"),
        F.sum("sentiment_score").alias("total"), F.count("sentiment_score").alias("scored"))
    parts = _with_channel(per_key, named).drop("channel_key").unionByName(_users_by_name(fact_message, named), allowMissingColumns=True)
    agg = parts.groupBy("name_no").agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum("users"), F.lit(0)).alias("dau"),
        F.sum("subs").alias("_subs"),
        F.try_divide(F.sum("total"), F.sum("scored")).alias("_avg"),
    ).join(names.withColumnRenamed("channel_name", "channel"), "name_no")
    return agg.select(
        "channel", "messages", F.col("dau").cast("long").alias("dau"),
        ratio_half_up(F.col("_subs") * 100, F.col("messages"), 1).alias("sub_pct"),
        F.round("_avg", 3).alias("avg_sentiment"),
    ).orderBy(F.desc("messages"), F.asc_nulls_first("channel"))


def report_daily(fact_message: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Messages and mean score per day and channel; the day as 'YYYY-MM-DD'; ordered by day."""
    per_day = fact_message.groupBy("date_key", "channel_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("total"),
        F.count("sentiment_score").alias("scored"))
    agg = _with_channel(per_day, dim_channel).groupBy("date_key", F.col("channel_name").alias("channel")).agg(
        F.sum("n").alias("messages"), F.try_divide(F.sum("total"), F.sum("scored")).alias("_avg"))
    return agg.select(
        F.col("date_key").cast("string").alias("dt"), "channel", "messages",
        F.round("_avg", 3).alias("avg_sentiment"),
    ).orderBy("dt", F.asc_nulls_first("channel"))


def report_revenue(fact_event: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Subscription events per channel: subs, resubs and gifted subs, each row counted once."""
    per_type = fact_event.groupBy("channel_key", "event_type").agg(F.count(F.lit(1)).alias("n"))
    of = lambda *types: F.sum(F.when(F.col("event_type").isin(*types), F.col("n")).otherwise(0))
    return _with_channel(per_type, dim_channel).groupBy(F.col("channel_name").alias("channel")).agg(
        of("sub").alias("subs"), of("resub").alias("resubs"),
        of("subgift", "submysterygift").alias("gifted"),
    ).orderBy(F.desc("subs"), F.desc("resubs"), F.asc_nulls_first("channel"))


def report_raids(fact_event: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Every raid credited to the receiving channel, largest first (unknown sizes first)."""
    raids = fact_event.where(F.col("event_type") == "raid")
    return (_with_channel(raids, dim_channel)
            .select(F.col("channel_name").alias("channel"), F.col("raid_viewers").alias("incoming_viewers"))
            .orderBy(F.desc_nulls_first("incoming_viewers"), F.asc_nulls_first("channel")))


def report_peak_viewers(fact_viewer: DataFrame) -> DataFrame:
    """Peak audience per channel name and the category at that peak (earliest, then smallest
    name on ties); null channel name gets a null category. Largest first."""
    order = F.struct(-F.col("viewer_count"), F.col("ts"), F.col("game_name").isNull(), F.col("game_name"))
    agg = fact_viewer.groupBy(F.col("channel_name").alias("channel")).agg(
        F.max("viewer_count").alias("peak_viewers"),
        F.min_by("game_name", order).alias("_game"),
    )
    return agg.select(
        "channel", "peak_viewers",
        F.when(F.col("channel").isNotNull(), F.col("_game")).alias("top_game"),
    ).orderBy(F.desc_nulls_last("peak_viewers"), F.asc_nulls_first("channel"))


def report_daily_dense(daily: DataFrame) -> DataFrame:
    """Every (day, channel) pair of the daily report, 0 where the channel had no messages.

    The day list is one small array (days are few); each channel row unfolds it, so the grid
    is built without pairing rows of two tables.
    """
    days = daily.agg(F.sort_array(F.collect_set("dt")).alias("_days")).withColumn("_k", F.lit(0))
    channels = daily.select("channel").distinct().withColumn("_k", F.lit(0))
    grid = (channels.join(F.broadcast(days), "_k")
            .select("channel", F.explode("_days").alias("dt")))
    counts = daily.select(F.col("dt").alias("_dt"), F.col("channel").alias("_ch"), "messages")
    dense = grid.join(counts, (F.col("dt") == F.col("_dt")) & F.col("channel").eqNullSafe(F.col("_ch")), "left")
    return dense.select("dt", "channel", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


def report_raid_ranks(raids: DataFrame) -> DataFrame:
    """Each raid labelled 'channel #n', n its rank over all raids (largest first, unknown sizes
    first, then channel). Numbered without a single-task window."""
    ranked = numbered(raids, [F.desc_nulls_first("incoming_viewers"), F.asc_nulls_first("channel")], out="n")
    return ranked.select(
        F.col("n").cast("int").alias("n"),
        F.concat(F.col("channel"), F.lit(" #"), F.col("n").cast("string")).alias("label"),
        "incoming_viewers",
    )


def report_values(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per number in the reports: report, channel, dt, item, measure and value. Raids are
    numbered within their channel by size (unknown first); mean scores and texts are left out."""
    out = None
    for name, report in stored.items():
        measures = [c for c, kind in report.dtypes if kind != "string" and c != "avg_sentiment"]
        by_size = Window.partitionBy("channel").orderBy(F.desc_nulls_first(measures[0]))
        item = F.row_number().over(by_size) if name == "raids" else F.lit(0)
        of = lambda c: F.col(c) if c in report.columns else F.lit(None).cast("string").alias(c)
        rows = report.select(F.lit(name).alias("report"), of("channel"), of("dt"), item.alias("item"),
                             *[F.col(m).cast("double").alias(m) for m in measures])
        tall = rows.unpivot(["report", "channel", "dt", "item"], measures, "measure", "value")
        out = tall if out is None else out.unionByName(tall)
    return out


def channel_scorecard(by_channel: DataFrame, revenue: DataFrame, raids: DataFrame,
                      peaks: DataFrame) -> DataFrame:
    """One row per channel name found in any report: messages, users, subscription events,
    raids received and their audience, and peak audience with its category.

    The reports are stacked with ``unionByName`` and folded by one grouped aggregate, instead
    of a chain of full outer joins.
    """
    stacked = (
        by_channel.select("channel", "messages", "dau")
        .unionByName(revenue.select("channel", "subs", "resubs", "gifted"), allowMissingColumns=True)
        .unionByName(raids.select("channel", F.lit(1).cast("long").alias("raids"),
                                  F.col("incoming_viewers").cast("long").alias("raid_viewers")),
                     allowMissingColumns=True)
        .unionByName(peaks.select("channel", "peak_viewers", "top_game"), allowMissingColumns=True)
        .where(F.col("channel").isNotNull())
    )
    counts = ["messages", "dau", "subs", "resubs", "gifted", "raids", "raid_viewers"]
    return stacked.groupBy("channel").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.max("peak_viewers").cast("int").alias("peak_viewers"),
        F.max("top_game").alias("top_game"),
    )


def approx_channel_users(fact_message: DataFrame, dim_channel: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Messages and estimated distinct users per day and channel (HyperLogLog++, ``rsd``)."""
    joined = _with_channel(fact_message, dim_channel)
    return joined.groupBy("date_key", F.col("channel_name").alias("channel")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("user_key", rsd).cast("long").alias("users"),
    )


def approx_viewer_quantiles(viewers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per channel: sample count and the 50th, 90th and 99th percentile audiences.

    ``percentile_approx`` returns values that occur in the data, with rank error at most
    n / ``accuracy``; its sketches merge map-side, so a busy channel costs no more than others.
    """
    counted = viewers.where(F.col("viewer_count").isNotNull())
    q = F.percentile_approx("viewer_count", [0.5, 0.9, 0.99], accuracy)
    agg = counted.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("channel", "n", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def top_emotes(chat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used emotes per channel over all rows (repeats kept), by uses then name.

    Counts are exact: a grouped count combines map-side, so the hot channel's many messages
    reduce to one row per (channel, emote) before the shuffle, and the top-k runs over the
    emote vocabulary only. Exact counts satisfy any error bound an estimate would.
    """
    from chatlens.functions.emotes import emote_names, non_empty

    uses = (chat.select("channel", F.explode(non_empty(emote_names(F.col("text"), F.col("emotes")))).alias("emote"))
            .groupBy("channel", "emote").agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("channel").orderBy(F.desc("uses"), F.asc("emote"))
    return (uses.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("channel", "rank", "emote", "uses"))
