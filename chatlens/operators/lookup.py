"""Looking up array elements in a large table by join, when a map literal would be too big.

Each row gets an id, its array is exploded with positions and joined to the table on the
element key (a shuffle join; adaptive execution splits a skewed hot key), the matches are
regrouped per row in position order, and the result is joined back. The input is checkpointed
first so the row ids are stable across the two reads of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.session import scratch_root

ROW_ID = "_lookup_rid"


def lookup_arrays(df: DataFrame, specs: list[tuple[str, Column, DataFrame, str]]) -> DataFrame:
    """For each (array column, key expression of an element ``x``, table, output name), add an
    array aligned with the input array holding the table's ``_val`` for each element's key
    (null where absent). ``key`` is a function from the element column to its key."""
    scratch_root(df.sparkSession)
    base = df.withColumn(ROW_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    out = base
    for array_col, key, table, name in specs:
        exploded = base.select(ROW_ID, F.posexplode(array_col).alias("_pos", "_elem"))
        keyed = exploded.select(ROW_ID, "_pos", key(F.col("_elem")).alias("_key"))
        matched = keyed.join(table.select("_key", "_val"), "_key", "left")
        regrouped = matched.groupBy(ROW_ID).agg(
            F.array_sort(F.collect_list(F.struct("_pos", "_val"))).alias("_l"))
        aligned = regrouped.select(ROW_ID, F.transform("_l", lambda x: x["_val"]).alias(name))
        out = out.join(aligned, ROW_ID, "left")
    return out.drop(ROW_ID)
