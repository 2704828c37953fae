"""What the operators share: reading the corpus, whole-text batches, staged tables, splits."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import run_folder

CHUNK_CHARS = 1 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Tables that this process has staged, and their folders.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The ``documents`` table, only the named columns."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select(*columns)


def staged(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back: later steps start from
    stored rows, so a lost executor costs a re-read and never a recomputation of the lineage. The
    shuffle files behind the table have served their purpose by then and are removed. ``batch_rows`` is how many
    rows at most go to a Python worker at a time, for steps that need much memory themselves."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = {SHUFFLE_CLEANUP: spark.conf.get(SHUFFLE_CLEANUP, "false"), BATCH_ROWS: spark.conf.get(BATCH_ROWS)}
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    spark.conf.set(BATCH_ROWS, str(batch_rows or before[BATCH_ROWS]))
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes the stored rows of tables that :func:`staged` has returned and nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id's text falls into the part kept out of training. A null id has
    no remainder and counts as training data."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def chunks(texts: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about ``limit`` characters, so that what a
    worker holds does not depend on how many rows a batch has."""
    part, size = [], 0
    for start in range(0, len(texts), 256):
        for text in texts.slice(start, 256).to_pylist():
            part.append(text or "")
            size += len(part[-1])
            if size >= limit:
                yield part
                part, size = [], 0
    if part:
        yield part


def add_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with ``columns`` set; a column of the same name is replaced."""
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def with_fields(df: DataFrame, fields: str) -> str:
    """The DDL schema of ``df`` with ``fields`` appended, replacing columns of the same name."""
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(fields)
    return StructType([f for f in df.schema.fields if f.name not in new.names] + new.fields)
