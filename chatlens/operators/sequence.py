"""Distributed row numbering without a single-task window.

``row_number()`` over an unpartitioned window, or over a window whose key holds a third of
the data, sorts that whole group in one task. Here rows are range-partitioned on the group
and order columns instead, so a large group is split across many tasks, then numbered in two
cheap passes:

1. each row gets ``monotonically_increasing_id()``, whose low 33 bits count rows within the
   partition, in sorted order;
2. per (partition, group) the first id and the row count are aggregated (a table no larger
   than groups + partitions); a running sum over partitions gives each group's offset.

A row's number is then its offset plus its place within the partition.

The ids describe physical partitions, so they are computed once and checkpointed (to the
session's ``spark.checkpoint.dir``) before the two passes read them: adaptive execution may
otherwise re-plan how a second read of the same shuffle is split, and the passes would disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.session import scratch_root

_PID, _MID = "_seq_pid", "_seq_mid"


def numbered(df: DataFrame, order: list[Column], by: list[str] | None = None,
             out: str = "n", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Adds ``out``: consecutive numbers from ``start`` per group ``by`` (or over all rows),
    following ``order``. Rows tied on every order column are numbered in an arbitrary order.
    """
    by = by or []
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by] + list(order)
    scratch_root(spark)
    ranged = (df.repartitionByRange(n_parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = ranged.groupBy(_PID, *by).agg(F.min(_MID).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    renamed = blocks.select(F.col(_PID).alias("_b_pid"),
                            *[F.col(b).alias(f"_b_{i}") for i, b in enumerate(by)],
                            "_first", "_offset")
    cond = F.col(_PID) == F.col("_b_pid")
    for i, b in enumerate(by):
        cond = cond & F.col(b).eqNullSafe(F.col(f"_b_{i}"))
    joined = ranged.join(renamed, cond, "inner").drop("_b_pid", *[f"_b_{i}" for i in range(len(by))])
    return (joined
            .withColumn(out, (F.col("_offset") + (F.col(_MID) - F.col("_first")) + start).cast("long"))
            .drop(_PID, _MID, "_first", "_offset"))
