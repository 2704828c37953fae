"""Sharding: deal documents into shards that are equal in bytes, tokens and rows at once.

Equal texts form a group and stay together. A group goes to the shard where the dot product of its
size and the shard's residual capacity is highest, the largest groups first. Only groups that hold
a visible part of the corpus are placed one by one; the others are gathered into a fixed number of
bundles by a hash of their text, so what is placed has a bound that doesn't depend on the data. A
group beyond a shard's capacity is split by a hash of the document id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.corpus import documents, staged

SHARDS = 8
BUNDLES = 4096
#: A group is placed on its own from this part of a shard's capacity in any dimension.
VISIBLE = 1 / 256
#: Parts into which a group beyond a shard's capacity is cut.
PIECES = 64
#: Rows that are numbered in one task.
NUMBERED = 100_000
SIZES = ("bytes", "tokens", "rows")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` with its text's bytes plus one (null: none), tokens (white space between them),
    checksum and the hash that names its group."""
    text = F.coalesce(F.col("text"), F.lit(""))
    gaps = F.regexp_count(text, F.lit(r"\s+"))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("bytes"),
                       (gaps + 1).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))


def packed(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item (a row of sizes), placed from the largest to the smallest."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    left, out = np.ones((shards, sizes.shape[1])), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        out[item] = shard = int(np.argmax(left @ share[item]))
        left[shard] -= share[item]
    return out


def assigned(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (as :func:`measured` returns them) with their ``shard``, from 0."""
    groups = staged(rows.groupBy("group").agg(*[F.sum(s).alias(s) for s in SIZES]), "groups")
    total = groups.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SIZES]).first()
    part = F.greatest(*[F.col(s) * shards / max(total[s], 1) for s in SIZES])
    # At most shards * len(SIZES) / VISIBLE groups can be visible.
    visible = groups.where(part >= VISIBLE).select("group", F.when(part > 1, PIECES).otherwise(1).alias("pieces"))
    marked = rows.join(F.broadcast(visible), "group", "left").withColumn("item", F.when(
        F.col("pieces").isNull(), F.struct(F.lit(None).cast("long").alias("group"), F.pmod("group", F.lit(BUNDLES)).alias("piece"))
    ).otherwise(F.struct("group", F.pmod(F.xxhash64("doc_id"), F.col("pieces").cast("long")).alias("piece"))))
    items = marked.groupBy("item").agg(*[F.sum(s).alias(s) for s in SIZES]).select(
        "item.*", *SIZES).orderBy("group", "piece").collect()
    places = packed(np.array([[r[s] for s in SIZES] for r in items], float).reshape(-1, len(SIZES)), shards)
    table = rows.sparkSession.createDataFrame(
        [(r["group"], r["piece"], int(p)) for r, p in zip(items, places)], "g long, p long, shard int")
    return marked.join(F.broadcast(table), F.col("item.group").eqNullSafe(F.col("g"))
                       & (F.col("item.piece") == F.col("p"))).drop("item", "pieces", "g", "p")


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``: numbers from 0 without gaps in each shard. A shard is numbered in parts of
    about ``NUMBERED`` rows, which then start where the part before has ended."""
    parts = max(1, -(-rows.count() // NUMBERED))
    cut = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    ends = cut.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32")
    return cut.withColumn("_at", F.row_number().over(own)).join(starts, ["shard", "_part"]).withColumn(
        "slot", F.col("_start") + F.col("_at") - 1).drop("_part", "_start", "_at")


def sharding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are near equal in bytes."""
    rows = staged(measured(documents(spark, base_dir, "doc_id", "text")), "measured")
    return numbered(staged(assigned(rows), "assigned")).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
