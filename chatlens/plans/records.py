"""Jobs over the raw stream records, computed in one batch pass.

The streaming jobs in :mod:`chatlens.streaming` produce the same tables incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions import polarity as P
from chatlens.operators import records as R
from chatlens.tables import read_table


def _lex(spark: SparkSession, base_dir: str) -> P.Lexicons:
    return P.load_lexicons(read_table(spark, base_dir, "word_lexicon"), read_table(spark, base_dir, "emote_lexicon"))


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.route(R.decode_stream_records(read_table(spark, base_dir, "stream_records")))


def decode_stream_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream records decoded to JSON text, bad and repeated records dropped."""
    return R.decode_stream_records(read_table(spark, base_dir, "stream_records"))


def stream_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decoded record's kind (chat or heartbeat) and channel."""
    return _routed(spark, base_dir).select("shard_id", "seq_no", "kind", "channel")


def stream_chat_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and second: chat messages, score sum and mean."""
    scored = R.chat_records(_routed(spark, base_dir), _lex(spark, base_dir))
    return R.finish_chat_metrics(R.chat_partials(scored))


def stream_top_emote_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and second: the most used emote."""
    chat = _routed(spark, base_dir).where(F.col("kind") == "chat")
    keys = chat.select("channel", "window_ts").distinct()
    return R.top_emote(keys, R.emote_partials(chat)).select("channel", "window_ts", "top_emote")


def stream_latest_viewers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and second: the latest heartbeat's audience and category."""
    return R.finish_latest_viewers(R.heartbeat_partials(_routed(spark, base_dir)))
