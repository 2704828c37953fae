"""Declared schemas of the raw inputs and the live store.

Schemas are declared rather than inferred: sampled inference can miss rare keys or pick the
wrong type for a field that is usually absent.
"""

from pyspark.sql import types as T

CHAT_FIELDS = [
    ("ts", T.DoubleType()),
    ("channel", T.StringType()),
    ("room_id", T.LongType()),
    ("msg_type", T.StringType()),
    ("user_id", T.StringType()),
    ("display_name", T.StringType()),
    ("text", T.StringType()),
    ("emotes", T.StringType()),
    ("is_sub", T.BooleanType()),
    ("is_mod", T.BooleanType()),
    ("bits", T.IntegerType()),
    ("event_info", T.StringType()),
]
CHAT_COLUMNS = [name for name, _ in CHAT_FIELDS]
CHAT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CHAT_FIELDS])

# Chat records read from landed files also keep this rare reply key.
LANDED_CHAT_SCHEMA = T.StructType(
    CHAT_SCHEMA.fields + [T.StructField("reply_parent_msg_id", T.StringType(), True)]
)

VIEWER_FIELDS = [
    ("ts", T.DoubleType()),
    ("channel", T.StringType()),
    ("viewer_count", T.IntegerType()),
    ("game", T.StringType()),
    ("title", T.StringType()),
    ("started_at", T.StringType()),
]
VIEWER_COLUMNS = [name for name, _ in VIEWER_FIELDS]
VIEWER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in VIEWER_FIELDS])

SCORED_CHAT_SCHEMA = T.StructType(
    CHAT_SCHEMA.fields + [T.StructField("sentiment_score", T.DoubleType(), True)]
)

# A decoded live record may be either kind; one parse reads the union of both field sets.
LIVE_RECORD_SCHEMA = T.StructType(
    CHAT_SCHEMA.fields
    + [
        T.StructField("viewer_count", T.StringType(), True),
        T.StructField("game", T.StringType(), True),
    ]
)

STREAM_RECORD_SCHEMA = T.StructType([
    T.StructField("seq_no", T.StringType(), True),
    T.StructField("shard_id", T.StringType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("data", T.StringType(), True),
])

METRIC_ITEM_SCHEMA = T.StructType([
    T.StructField("write_seq", T.LongType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("window_ts", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("count", T.LongType(), True),
    T.StructField("sent_sum", T.DoubleType(), True),
    T.StructField("avg_sentiment", T.DoubleType(), True),
    T.StructField("top_emote", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("viewers", T.IntegerType(), True),
    T.StructField("game", T.StringType(), True),
    T.StructField("expire_at", T.LongType(), True),
])

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

WORD_LEXICON_SCHEMA = T.StructType([
    T.StructField("token", T.StringType(), True),
    T.StructField("valence", T.DoubleType(), True),
    T.StructField("kind", T.StringType(), True),
])

EMOTE_LEXICON_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("weight", T.DoubleType(), True),
    T.StructField("emote_id", T.StringType(), True),
])
