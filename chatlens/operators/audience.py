"""Audience analysis: broadcasts, raids, categories, clips, shared chatters and channel names over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.asof import known_at
from chatlens.operators.gold import MESSAGE_TYPES

SUBSCRIPTION_TYPES = ("sub", "resub", "subgift", "submysterygift")
HOUR = 3600
RAID_SPAN = 600
MOMENT_SPAN = 300


def _hour(ts: Column) -> Column:
    return F.floor(ts / HOUR).cast("long")


def broadcast_report(silver_viewers: DataFrame, silver_chat: DataFrame) -> DataFrame:
    """Per broadcast (channel and start): time span, audience, messages, chatters, subscriptions.

    Chat is matched by channel and hour first, and only then by the exact span, so a channel's
    whole history is never compared with each of its broadcasts.
    """
    samples = silver_viewers.where(F.col("channel").isNotNull() & (F.col("started_at") != ""))
    spans = samples.groupBy("channel", "started_at").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("samples"),
        F.avg("viewer_count").alias("avg_viewers"), F.max("viewer_count").alias("peak_viewers"))
    hours = spans.select("channel", "started_at", "first_ts", "last_ts", F.explode(
        F.sequence(_hour(F.col("first_ts")), _hour(F.col("last_ts")))).alias("hour"))
    chat = silver_chat.where(F.col("msg_type").isin(*MESSAGE_TYPES, *SUBSCRIPTION_TYPES)).select(
        "channel", "ts", "user_key", _hour(F.col("ts")).alias("hour"),
        F.col("msg_type").isin(*MESSAGE_TYPES).alias("message"))
    held = chat.join(hours, ["channel", "hour"]).where(F.col("ts").between(F.col("first_ts"), F.col("last_ts")))
    # One row per chatter before users are counted, so a busy chatter is folded before the shuffle.
    per_user = held.groupBy("channel", "started_at", "user_key").agg(
        F.count_if("message").alias("messages"), F.count_if(~F.col("message")).alias("subscriptions"))
    activity = per_user.groupBy("channel", "started_at").agg(
        F.sum("messages").alias("messages"),
        F.count_if(F.col("user_key").isNotNull() & (F.col("messages") > 0)).alias("chatters"),
        F.sum("subscriptions").alias("subscriptions"))
    return spans.join(activity, ["channel", "started_at"], "left").na.fill(
        0, ["messages", "chatters", "subscriptions"])


def raid_impact(fact_event: DataFrame, fact_message: DataFrame, span: int = RAID_SPAN) -> DataFrame:
    """Per raid: messages in the ``span`` seconds before and after it, and chatters whose first
    message ever on the channel falls in the time after it.

    Messages are counted per channel and millisecond before they meet the raids.
    """
    width = span * 1000
    millis = F.round(F.col("ts") * 1000).cast("long")
    raids = fact_event.where((F.col("event_type") == "raid") & (F.col("channel_key") > 0)).select(
        "ts", "channel_key", "raid_viewers", millis.alias("at"))
    per_user = fact_message.where(F.col("channel_key") > 0).select("channel_key", "user_key", millis.alias("ms"))
    counts = per_user.groupBy("channel_key", "ms").agg(F.count(F.lit(1)).alias("n"))
    firsts = per_user.where(F.col("user_key").isNotNull()).groupBy("channel_key", "user_key").agg(
        F.min("ms").alias("ms")).groupBy("channel_key", "ms").agg(F.count(F.lit(1)).alias("new"))
    activity = counts.unionByName(firsts, allowMissingColumns=True).withColumn("slot", F.floor(F.col("ms") / width))
    # The time around a raid touches three slots of its own length.
    slot = F.floor(F.col("at") / width)
    near = raids.select("channel_key", "at").distinct().withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
    after = F.col("ms") >= F.col("at")
    found = near.join(activity, ["channel_key", "slot"]).where(
        (F.col("ms") >= F.col("at") - width) & (F.col("ms") < F.col("at") + width)
    ).groupBy("channel_key", "at").agg(
        F.sum(F.when(~after, F.col("n"))).alias("messages_before"),
        F.sum(F.when(after, F.col("n"))).alias("messages_after"),
        F.sum(F.when(after, F.col("new"))).alias("new_chatters"))
    counted = ["messages_before", "messages_after", "new_chatters"]
    return raids.join(found, ["channel_key", "at"], "left").na.fill(0, counted).select(
        "ts", "channel_key", "raid_viewers", *counted)


def audience_overlap(fact_message: DataFrame) -> DataFrame:
    """Pairs of channels with common chatters, how many, and their Jaccard similarity.

    Users are first grouped by the set of channels they chat in. Pairs are made once per distinct
    set, not once per user, so the work follows the variety of audiences rather than their size.
    """
    chatters = fact_message.where((F.col("channel_key") > 0) & F.col("user_key").isNotNull()).select(
        "channel_key", "user_key").distinct()
    sets = chatters.groupBy("user_key").agg(F.sort_array(F.collect_set("channel_key")).alias("channels")).groupBy(
        "channels").agg(F.count(F.lit(1)).alias("users"))
    sizes = sets.select(F.explode("channels").alias("channel"), "users").groupBy("channel").agg(
        F.sum("users").alias("chatters"))
    firsts = sets.where(F.size("channels") > 1).select("users", "channels", F.posexplode("channels").alias("i", "channel_a"))
    pairs = firsts.select("users", "channel_a", F.explode(
        F.slice("channels", F.col("i") + 2, F.size("channels"))).alias("channel_b"))
    shared = pairs.groupBy("channel_a", "channel_b").agg(F.sum("users").alias("shared"))
    of = lambda side: sizes.select(F.col("channel").alias(f"channel_{side}"), F.col("chatters").alias(f"chatters_{side}"))
    return shared.join(of("a"), "channel_a").join(of("b"), "channel_b").select(
        "channel_a", "channel_b", "chatters_a", "chatters_b", "shared",
        (F.col("shared") / (F.col("chatters_a") + F.col("chatters_b") - F.col("shared"))).alias("similarity"))


def channel_name_history(silver_chat: DataFrame) -> DataFrame:
    """Periods in which a room kept its name. A day's name is the one on most of its rows (the
    smallest on ties); the last period is open and current."""
    per_name = silver_chat.where((F.col("room_id") > 0) & F.col("channel").isNotNull()).groupBy(
        "room_id", "dt", "channel").agg(F.count(F.lit(1)).alias("n"))
    days = per_name.groupBy("room_id", "dt").agg(
        F.min_by("channel", F.struct(-F.col("n"), F.col("channel"))).alias("name"))
    by_day = Window.partitionBy("room_id").orderBy("dt")
    starts = days.withColumn("before", F.lag("name").over(by_day)).where(~F.col("name").eqNullSafe(F.col("before")))
    return starts.withColumn("valid_to", F.date_sub(F.lead("dt").over(by_day), 1)).select(
        F.col("room_id").alias("channel_key"), F.col("name").alias("channel_name"),
        F.col("dt").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def category_report(fact_viewer: DataFrame, silver_chat: DataFrame) -> DataFrame:
    """Per category: its samples, channels and audience, and the messages and chatters it drew. A message belongs to
    what its channel was last seen streaming, and to no category if that is unknown or has no name."""
    audience = fact_viewer.where(F.col("game_name") != "").groupBy("game_name").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("channel_name").alias("channels"),
        F.avg("viewer_count").alias("avg_viewers"), F.max("viewer_count").alias("peak_viewers"))
    # Of samples at the same time the largest audience counts, then the greatest name.
    samples = fact_viewer.select(F.col("channel_name").alias("key"), F.col("ts").alias("at"),
                                 F.struct("ts", "viewer_count", "game_name").alias("value"))
    said = silver_chat.where(F.col("msg_type").isin(*MESSAGE_TYPES) & F.col("channel").isNotNull()).select(
        F.col("channel").alias("key"), F.col("ts").alias("at"), "user_key")
    per_user = known_at(said, samples).groupBy(F.col("value.game_name").alias("game_name"), "user_key").agg(
        F.count(F.lit(1)).alias("messages"))
    drawn = per_user.groupBy("game_name").agg(F.sum("messages").alias("messages"), F.count("user_key").alias("chatters"))
    return audience.join(drawn, "game_name", "left").na.fill(0, ["messages", "chatters"])


def busiest_moments(fact_message: DataFrame, span: int = MOMENT_SPAN) -> DataFrame:
    """Per channel and day: the ``span`` seconds with the most messages (the earliest on ties), and the chatters in
    them. A moment begins with any message, belongs to that message's day and may reach into the next.

    Messages are counted per millisecond first. A channel's time is cut into slots that are searched apart; the
    messages just after a slot are copied into it, for moments that reach over its end.
    """
    width, slot_width = span * 1000, max(HOUR, 4 * span) * 1000
    said = fact_message.where(F.col("channel_key") > 0).select(
        F.col("date_key").alias("dt"), "channel_key", "user_key", F.round(F.col("ts") * 1000).cast("long").alias("ms"))
    counts = said.groupBy("dt", "channel_key", "ms").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("ms") / slot_width)
    placed = counts.withColumn("own", own).withColumn("slot", F.explode(
        F.when(F.col("ms") - own * slot_width < width, F.array(own - 1, own)).otherwise(F.array(own))))
    ahead = Window.partitionBy("channel_key", "slot").orderBy("ms").rangeBetween(0, width - 1)
    best = placed.withColumn("held", F.sum("n").over(ahead)).where("slot = own").groupBy("dt", "channel_key").agg(
        F.max(F.struct("held", (-F.col("ms")).alias("before"))).alias("best"), F.sum("n").alias("day_messages")).select(
        "dt", "channel_key", (-F.col("best.before")).alias("start_ms"), F.col("best.held").alias("messages"), "day_messages")
    # A moment is no longer than a slot, so it touches two at most.
    near = best.withColumn("slot", F.explode(F.array_distinct(F.array(
        F.floor(F.col("start_ms") / slot_width), F.floor((F.col("start_ms") + width - 1) / slot_width)))))
    there = said.where(F.col("user_key").isNotNull()).select("channel_key", "user_key", "ms", own.alias("slot"))
    chatters = near.join(there, ["channel_key", "slot"]).where(
        F.col("ms").between(F.col("start_ms"), F.col("start_ms") + width - 1)).select(
        "dt", "channel_key", "user_key").distinct().groupBy("dt", "channel_key").agg(F.count(F.lit(1)).alias("chatters"))
    return best.join(chatters, ["dt", "channel_key"], "left").na.fill(0, ["chatters"]).select(
        "dt", "channel_key", "start_ms", "messages", "chatters", "day_messages")
