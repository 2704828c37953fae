"""Data checks on the star schema: uniqueness, not-null and relationships.

Null keys never fail a uniqueness or relationship check. Any failure blocks publishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, column: str, target: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once: (target, value, n)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(target).alias("target"), F.col(column).cast("string").alias("value"), "n"))


def null_keys(df: DataFrame, column: str, target: str) -> DataFrame:
    """One row: (target, number of rows whose ``column`` is null)."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(target).alias("target"), F.col("failures").cast("long"))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Non-null child keys absent from the parent: (relation, value, rows holding it)."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    held = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    return (held.join(keys, F.col(fk) == F.col("_pk"), "left_anti")
            .select(F.lit(relation).alias("relation"), F.col(fk).cast("string").alias("value"),
                    F.col("rows").cast("long")))


@dataclass
class Star:
    """The Gold tables a check run looks at."""

    dim_channel: DataFrame
    dim_user: DataFrame
    fact_message: DataFrame
    fact_event: DataFrame


UNIQUE = [("dim_channel", "channel_key"), ("dim_user", "user_key")]
NOT_NULL = [("dim_channel", "channel_key"), ("dim_user", "user_key"), ("fact_message", "channel_key")]
RELATIONSHIPS = [
    ("fact_message", "channel_key", "dim_channel", "channel_key"),
    ("fact_message", "user_key", "dim_user", "user_key"),
    ("fact_event", "channel_key", "dim_channel", "channel_key"),
]


def check_unique(star: Star) -> DataFrame:
    out = None
    for table, column in UNIQUE:
        part = duplicate_keys(getattr(star, table), column, f"{table}.{column}")
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null(star: Star) -> DataFrame:
    out = None
    for table, column in NOT_NULL:
        part = null_keys(getattr(star, table), column, f"{table}.{column}")
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(star: Star) -> DataFrame:
    out = None
    for child, fk, parent, pk in RELATIONSHIPS:
        part = orphan_keys(getattr(star, child), fk, getattr(star, parent), pk,
                           f"{child}.{fk} -> {parent}.{pk}")
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(star: Star) -> DataFrame:
    """Eight rows: check name, failures and whether it passed.

    Failures are distinct repeated values for uniqueness, null rows for not-null, and child
    rows with an orphan key for relationships.
    """
    rows = []
    for table, column in UNIQUE:
        dup = duplicate_keys(getattr(star, table), column, "")
        rows.append(dup.agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit(f"unique:{table}.{column}").alias("check"), "failures"))
    for table, column in NOT_NULL:
        rows.append(null_keys(getattr(star, table), column, "")
                    .select(F.lit(f"not_null:{table}.{column}").alias("check"), "failures"))
    for child, fk, parent, pk in RELATIONSHIPS:
        orphans = orphan_keys(getattr(star, child), fk, getattr(star, parent), pk, "")
        rows.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))
                    .select(F.lit(f"relationships:{child}.{fk}").alias("check"), "failures"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("check", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


class QualityGateError(RuntimeError):
    """Raised when a publish step is attempted while data checks fail."""


def assert_passed(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any check failed (one small action on 8 rows)."""
    failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise QualityGateError("data checks failed: " + ", ".join(sorted(failed)))
