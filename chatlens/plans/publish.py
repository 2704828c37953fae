"""Saving tables: named catalog tables over Parquet folders under the shared scratch root."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlens.session import run_folder


def save_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return the saved table, so later steps read the
    stored rows once instead of recomputing their lineage.

    The rows go to ``<root>/<name>`` as Parquet (``root`` defaults to a new folder under the
    shared scratch root) and the catalog name is pointed at them, replacing the previous
    table. A frame returned by an earlier save keeps reading its own files.
    """
    spark = df.sparkSession
    path = f"{(root or run_folder(spark, 'warehouse')).rstrip('/')}/{name}"
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
