"""The offline dashboard snapshot: the six reports as one JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_array(report: DataFrame, sort_keys: list, fields: list) -> DataFrame:
    """One row holding the report's rows as an array of structs, ordered by ``sort_keys``.

    Reports are small (channels, days, raids), so gathering one into a single row is cheap.
    The order is imposed by sorting structs whose leading fields are the sort keys (struct
    comparison puts nulls first), not by the order rows happen to be collected in.
    """
    keyed = F.struct(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)]).alias("k"),
                     F.struct(*fields).alias("v"))
    arr = report.agg(F.sort_array(F.collect_list(keyed)).alias("a"))
    return arr.select(F.transform("a", lambda x: x["v"]).alias("a"))


def build_snapshot(kpis: DataFrame, by_channel: DataFrame, daily: DataFrame, revenue: DataFrame,
                   raids: DataFrame, peaks: DataFrame, note: str = "") -> DataFrame:
    """One row: ``kpis`` struct, five ordered report arrays, and ``generated_note``."""
    parts = {
        "kpis": kpis.select(F.struct(
            F.col("messages").alias("msgs"), F.col("unique_users").alias("users"),
            "channels", "days", "raids", F.col("cheer_bits").alias("bits")).alias("a")),
        "by_channel": _as_array(by_channel, [-F.col("messages"), F.col("channel")], [
            "channel", F.col("messages").alias("msgs"), "dau", "sub_pct",
            F.col("avg_sentiment").alias("avg_sent")]),
        "daily": _as_array(daily, [F.col("dt"), F.col("channel")], [
            "dt", "channel", F.col("messages").alias("msgs"), F.col("avg_sentiment").alias("avg_sent")]),
        "revenue": _as_array(revenue, [-F.col("subs"), -F.col("resubs"), F.col("channel")], [
            "channel", "subs", "resubs", F.col("gifted").alias("gifts")]),
        "raids": _as_array(raids, [F.col("incoming_viewers").isNotNull(), -F.col("incoming_viewers"),
                                   F.col("channel")], [
            "channel", F.col("incoming_viewers").alias("viewers")]),
        "viewers": _as_array(peaks, [F.col("peak_viewers").isNull(), -F.col("peak_viewers"), F.col("channel")], [
            "channel", F.col("peak_viewers").alias("peak"), F.col("top_game").alias("game")]),
    }
    row = None
    for name, part in parts.items():
        one = part.select(F.lit(0).alias("_k"), F.col("a").alias(name))
        row = one if row is None else row.join(one, "_k")
    return row.drop("_k").withColumn("generated_note", F.lit(note))
