"""Loading the input tables of a dataset folder by name, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import schemas

TABLE_SCHEMAS = {
    "chat_log": schemas.CHAT_SCHEMA,
    "viewer_beats": schemas.VIEWER_SCHEMA,
    "stream_records": schemas.STREAM_RECORD_SCHEMA,
    "metric_items": schemas.METRIC_ITEM_SCHEMA,
    "landing_lines": schemas.LANDING_LINE_SCHEMA,
    "word_lexicon": schemas.WORD_LEXICON_SCHEMA,
    "emote_lexicon": schemas.EMOTE_LEXICON_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` read as a stream with its declared schema, whether it is one file or a folder of
    files. The streaming source takes a single file only where the path is a pattern, so the name is written as one."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")
