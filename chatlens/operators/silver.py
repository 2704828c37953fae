"""Silver layer: deduplicated, pseudonymised chat and cleaned viewer heartbeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions import keys as K

DEDUP_KEY = ["ts", "user_id", "text", "msg_type"]


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def dedup_chat(chat: DataFrame, key: list[str] | None = None, prefer: str = "channel") -> DataFrame:
    """One row per key (nulls match nulls): the smallest ``prefer`` value, nulls last, then the
    smallest remaining columns in table order, nulls last. All columns are kept.

    Written as a grouped ``min`` over a struct of the columns rather than a window: the aggregate
    combines copies map-side, so a key with millions of copies (a bot flood) never lands whole in
    one task. The columns are read back from that struct, so each is shuffled once.
    """
    key = key or DEDUP_KEY
    cols = chat.columns
    order = [prefer] + [c for c in cols if c not in key and c != prefer]
    smallest = F.min(F.struct(*[part.alias(f"{kind}{i}") for i, c in enumerate(order)
                                for kind, part in zip(("null", "value"), _asc_nulls_last(F.col(c)))]))
    kept = chat.groupBy(*key).agg(smallest.alias("m"))
    return kept.select(*[F.col(c) if c in key else F.col(f"m.value{order.index(c)}").alias(c) for c in cols])


SILVER_CHAT_COLUMNS = ["ts", "channel", "room_id", "msg_type", "user_key", "text", "emotes", "is_sub", "is_mod",
                       "bits", "event_info", "sentiment_score", "dt"]


def silver_rows(chat: DataFrame, salt: str = K.DEFAULT_SALT, key_length: int = K.DEFAULT_KEY_LENGTH) -> DataFrame:
    """Silver rows without requiring a score: non-null text (empty kept), deduplicated, user
    id replaced by a salted key, display name dropped, UTC date added. A ``sentiment_score``
    column of the input is carried along."""
    kept = dedup_chat(chat.where(F.col("text").isNotNull()))
    extra = ["sentiment_score"] if "sentiment_score" in kept.columns else []
    return kept.select(
        "ts", "channel", "room_id", "msg_type",
        K.pseudonymize(F.col("user_id"), salt, key_length).alias("user_key"),
        "text", "emotes", "is_sub", "is_mod", "bits", "event_info", *extra,
        K.epoch_to_date(F.col("ts")).alias("dt"),
    )


def with_score(rows: DataFrame, lex=None) -> DataFrame:
    """Silver rows with ``sentiment_score``: kept if present, else computed with ``lex``.

    Scoring after deduplication keeps the same rows as scoring first: the kept row is chosen by
    columns ordered before the score, and rows tied on all of them share text and tag, hence
    the score. Scoring last also lets a query that filters (to messages, say) or never reads
    the score skip most of the work.
    """
    if "sentiment_score" in rows.columns:
        return rows
    if lex is None:
        raise ValueError("unscored chat needs lexicons")
    from chatlens.operators.scoring import score_chat
    return score_chat(rows, lex)


def silver_chat(chat: DataFrame, lex=None, salt: str = K.DEFAULT_SALT) -> DataFrame:
    """Cleaned chat: :func:`silver_rows` plus the message score, in table column order.

    ``chat`` is either scored chat (has ``sentiment_score``) or raw chat with ``lex`` given.
    """
    return with_score(silver_rows(chat, salt), lex).select(*SILVER_CHAT_COLUMNS)


def silver_viewers(viewers: DataFrame) -> DataFrame:
    """Heartbeats with a count (zero kept), repeats kept, plus the UTC date."""
    return viewers.where(F.col("viewer_count").isNotNull()).select(
        *[F.col(c) for c in viewers.columns], K.epoch_to_date(F.col("ts")).alias("dt"))


def pseudonymize_users(chat: DataFrame, salt: str = K.DEFAULT_SALT) -> DataFrame:
    """Distinct raw user ids with their salted keys (null id gives a null key)."""
    return (chat.select("user_id").distinct()
            .select("user_id", K.pseudonymize(F.col("user_id"), salt).alias("user_key")))


def epoch_dates(*frames: DataFrame) -> DataFrame:
    """Distinct ``ts`` over the frames with the UTC date of each."""
    ts = None
    for f in frames:
        part = f.select("ts")
        ts = part if ts is None else ts.unionByName(part)
    return ts.distinct().select("ts", K.epoch_to_date(F.col("ts")).alias("dt"))


def raid_sizes(chat: DataFrame) -> DataFrame:
    """Distinct event payloads with the raid size they carry (or null)."""
    return (chat.select("event_info").distinct()
            .select("event_info", K.raid_viewers(F.col("event_info")).alias("raid_viewers")))


