"""The batch path as jobs: scoring, Silver, the star schema, data checks and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions import polarity as P
from chatlens.functions.keys import DEFAULT_SALT
from chatlens.operators import gold, quality, reports, scoring, silver
from chatlens.plans.publish import save_table
from chatlens.session import stage_parquet
from chatlens.tables import read_table


@dataclass
class Inputs:
    chat: DataFrame
    viewers: DataFrame
    lex: P.Lexicons | None


def load_inputs(spark: SparkSession, base_dir: str, with_lexicons: bool = True) -> Inputs:
    lex = None
    if with_lexicons:
        lex = P.load_lexicons(read_table(spark, base_dir, "word_lexicon"),
                              read_table(spark, base_dir, "emote_lexicon"))
    return Inputs(read_table(spark, base_dir, "chat_log"), read_table(spark, base_dir, "viewer_beats"), lex)


@dataclass
class Warehouse:
    silver_chat: DataFrame
    silver_viewers: DataFrame
    dim_channel: DataFrame
    dim_user: DataFrame
    dim_date: DataFrame
    dim_game: DataFrame
    fact_message: DataFrame
    fact_event: DataFrame
    fact_viewer: DataFrame

    def star(self) -> quality.Star:
        return quality.Star(self.dim_channel, self.dim_user, self.fact_message, self.fact_event)

    TABLES = ("silver_chat", "silver_viewers", "dim_channel", "dim_user", "dim_date", "dim_game",
              "fact_message", "fact_event", "fact_viewer")


def build_warehouse(chat: DataFrame, viewers: DataFrame, lex: P.Lexicons | None,
                    salt: str = DEFAULT_SALT, reuse: bool = False, stage_messages: bool = False) -> Warehouse:
    """Lazy Silver and Gold frames over raw chat (with ``lex``) or scored chat.

    With ``reuse``, the deduplicated Silver rows are stored once as Parquet under the session's
    ``spark.checkpoint.dir`` and every Gold table reads them, instead of each branch of a
    multi-table query repeating the dedup shuffle. Scores are computed only where read; with
    ``stage_messages`` the scored message fact is also stored once, for queries that read it in
    several branches.
    """
    rows = silver.silver_rows(chat, salt)
    if reuse:
        rows = stage_parquet(rows, "silver-rows")
    scored = silver.with_score(rows, lex)
    sv = silver.silver_viewers(viewers)
    messages = gold.fact_message(scored)
    if stage_messages:
        messages = stage_parquet(messages, "fact-message")
    return Warehouse(
        silver_chat=scored.select(*silver.SILVER_CHAT_COLUMNS),
        silver_viewers=sv,
        dim_channel=gold.dim_channel(rows),
        dim_user=gold.dim_user(rows),
        dim_date=gold.dim_date(rows),
        dim_game=gold.dim_game(sv),
        fact_message=messages,
        fact_event=gold.fact_event(rows),
        fact_viewer=gold.fact_viewer(sv),
    )


def warehouse_for(spark: SparkSession, base_dir: str, salt: str = DEFAULT_SALT, reuse: bool = False) -> Warehouse:
    inputs = load_inputs(spark, base_dir)
    return build_warehouse(inputs.chat, inputs.viewers, inputs.lex, salt, reuse)


def shared(spark: SparkSession, base_dir: str) -> Warehouse:
    """The warehouse for queries that read several Gold tables (Silver rows computed once)."""
    return warehouse_for(spark, base_dir, reuse=True)


# --- Silver and Gold as jobs ------------------------------------------------------------

def silver_chat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the cleaned, deduplicated, pseudonymised and scored chat table."""
    return save_table(warehouse_for(spark, base_dir).silver_chat, "silver_chat")


def silver_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save heartbeats that carry a count, with their UTC date."""
    return save_table(silver.silver_viewers(read_table(spark, base_dir, "viewer_beats")), "silver_viewers")


def dim_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the channel dimension: distinct (room id, name) pairs with a positive room id."""
    return save_table(warehouse_for(spark, base_dir).dim_channel, "dim_channel")


def dim_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the user dimension: per user key, ever a subscriber and first day seen."""
    return save_table(warehouse_for(spark, base_dir).dim_user, "dim_user")


def dim_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the date dimension: days with chat, with weekday (Sunday 0), year and month."""
    return save_table(warehouse_for(spark, base_dir).dim_date, "dim_date")


def dim_game_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the game dimension: distinct non-empty categories of counted heartbeats."""
    return save_table(gold.dim_game(silver.silver_viewers(read_table(spark, base_dir, "viewer_beats"))), "dim_game")


def fact_message_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the message fact: chat and cheer rows with length, emote flag and score."""
    return save_table(warehouse_for(spark, base_dir).fact_message, "fact_message")


def fact_event_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the event fact: every other typed row, with the raid size from its payload."""
    return save_table(warehouse_for(spark, base_dir).fact_event, "fact_event")


def fact_viewer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the viewer fact: one row per counted heartbeat, keyed by channel name."""
    return save_table(_fact_viewer(spark, base_dir), "fact_viewer")


def _fact_viewer(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.fact_viewer(silver.silver_viewers(read_table(spark, base_dir, "viewer_beats")))


# --- Column-level operators over the raw tables ----------------------------------------------

def dedup_chat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw chat with one row per (ts, user, text, type), the smallest channel kept."""
    return silver.dedup_chat(read_table(spark, base_dir, "chat_log"))


def pseudonymize_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw user id with its salted, truncated hash key."""
    return silver.pseudonymize_users(read_table(spark, base_dir, "chat_log"))


def epoch_to_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct epoch time of chat and heartbeats with its UTC date."""
    return silver.epoch_dates(read_table(spark, base_dir, "chat_log"), read_table(spark, base_dir, "viewer_beats"))


def raid_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event payload with the raid size it carries, if a plain number."""
    return silver.raid_sizes(read_table(spark, base_dir, "chat_log"))


def extract_emotes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (text, tag) pair with the emote names the tag cuts out."""
    return scoring.extract_emotes(read_table(spark, base_dir, "chat_log"))


def emote_polarity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (text, tag) pair with its known emotes and their mean weight."""
    inputs = load_inputs(spark, base_dir)
    return scoring.emote_polarity(inputs.chat, inputs.lex)


def blend_sentiment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct (text, tag) pair with emote score, text weight and blended score."""
    inputs = load_inputs(spark, base_dir)
    return scoring.blend_sentiment(inputs.chat, inputs.lex)


def text_polarity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct text with its rule-based word polarity."""
    inputs = load_inputs(spark, base_dir)
    return scoring.text_polarity(inputs.chat, inputs.lex)


def score_chat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw chat row with its message score."""
    inputs = load_inputs(spark, base_dir)
    return scoring.score_chat(inputs.chat, inputs.lex)


def sentiment_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live store write with the pos / neg / neu label of its mean score."""
    return scoring.sentiment_label(read_table(spark, base_dir, "metric_items"))


# --- Reports ---------------------------------------------------------------------------

def report_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals: messages, users, channels, days, raids and cheer bits."""
    w = shared(spark, base_dir)
    return reports.report_kpis(w.fact_message, w.fact_event, w.dim_user, w.dim_channel, w.dim_date)


def report_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: messages, distinct users, subscriber share and mean score."""
    w = shared(spark, base_dir)
    return reports.report_by_channel(w.fact_message, w.dim_channel)


def report_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and mean score per day and channel."""
    w = shared(spark, base_dir)
    return reports.report_daily(w.fact_message, w.dim_channel)


def report_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: subscription, resubscription and gifted-sub events."""
    w = shared(spark, base_dir)
    return reports.report_revenue(w.fact_event, w.dim_channel)


def report_raids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raid with the receiving channel and incoming audience, largest first."""
    w = shared(spark, base_dir)
    return reports.report_raids(w.fact_event, w.dim_channel)


def report_peak_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak audience per channel and the category at the peak."""
    return reports.report_peak_viewers(_fact_viewer(spark, base_dir))


def report_daily_dense_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily messages for every observed (day, channel) pair, zero-filled."""
    w = shared(spark, base_dir)
    return reports.report_daily_dense(reports.report_daily(w.fact_message, w.dim_channel))


def report_raid_ranks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raid labelled 'channel #n' by its rank among all raids."""
    w = shared(spark, base_dir)
    return reports.report_raid_ranks(reports.report_raids(w.fact_event, w.dim_channel))


def channel_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per channel joining messages, users, subs, raids and peak audience."""
    w = shared(spark, base_dir)
    return reports.channel_scorecard(
        reports.report_by_channel(w.fact_message, w.dim_channel),
        reports.report_revenue(w.fact_event, w.dim_channel),
        reports.report_raids(w.fact_event, w.dim_channel),
        reports.report_peak_viewers(w.fact_viewer),
    )


def approx_channel_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and estimated distinct users per day and channel."""
    w = shared(spark, base_dir)
    return reports.approx_channel_users(w.fact_message, w.dim_channel)


def approx_viewer_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: sample count and approximate audience percentiles."""
    return reports.approx_viewer_quantiles(read_table(spark, base_dir, "viewer_beats"))


def approx_top_emotes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most used emotes per channel over the whole chat log."""
    return reports.top_emotes(read_table(spark, base_dir, "chat_log"), 10)


# --- Data checks -----------------------------------------------------------------------

def check_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys in the channel and user dimensions."""
    return quality.check_unique(shared(spark, base_dir).star())


def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null key counts in the two dimension keys and the message fact's channel key."""
    return quality.check_not_null(shared(spark, base_dir).star())


def check_relationships_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys that have no dimension row."""
    return quality.check_relationships(shared(spark, base_dir).star())


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight data checks with failure counts; any failure blocks publishing."""
    return quality.quality_report(shared(spark, base_dir).star())
