"""Landed JSON-lines files: Bronze landing, typed readers and the external Bronze table.

Chat files are named ``chat_*.jsonl`` and heartbeat files ``viewers_*.jsonl``, in any
subfolder of the landing root (case matters, so ``CHAT_*`` and ``*.jsonl.tmp`` are not data).
``viewers_demo.jsonl`` is an earlier output of the heartbeat demo job, not a source.
Each line is one JSON object; blank lines, invalid JSON and non-object JSON are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.functions.json_text import is_json_object
from chatlens.schemas import CHAT_COLUMNS, LANDED_CHAT_SCHEMA, VIEWER_COLUMNS, VIEWER_SCHEMA

CHAT_FILE = r"^chat_.*\.jsonl$"
VIEWER_FILE = r"^viewers_.*\.jsonl$"
DEMO_OUTPUT_FILE = "viewers_demo.jsonl"
CHAT_GLOB = "chat_*.jsonl"
VIEWER_GLOB = "viewers_*.jsonl"
LANDED_GLOB = "{chat_*.jsonl,viewers_*.jsonl}"
#: Bytes that are copied at a time.
COPIED = 8 << 20


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def chat_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of chat files, from a (path, line_no, line) table of landed lines."""
    return lines.where(file_name(F.col("path")).rlike(CHAT_FILE))


def viewer_file_lines(lines: DataFrame, skip_demo_output: bool = True) -> DataFrame:
    """Lines of heartbeat files, leaving out the demo job's own earlier output."""
    name = file_name(F.col("path"))
    kept = lines.where(name.rlike(VIEWER_FILE))
    if skip_demo_output:
        kept = kept.where(name != DEMO_OUTPUT_FILE)
    return kept


def landed_file_lines(lines: DataFrame) -> DataFrame:
    """Lines of every landed file (chat and heartbeats, demo output included)."""
    name = file_name(F.col("path"))
    return lines.where(name.rlike(CHAT_FILE) | name.rlike(VIEWER_FILE))


def json_objects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Keep lines that parse as a JSON object."""
    return lines.where(is_json_object(F.col(line)))


def parse_chat(lines: DataFrame, line: str = "line", keep_reply_key: bool = True) -> DataFrame:
    """Typed chat records from JSON lines; missing fields are null, ``event_info`` is the
    nested object as JSON text."""
    parsed = json_objects(lines, line).select(F.from_json(F.col(line), LANDED_CHAT_SCHEMA).alias("r"))
    cols = CHAT_COLUMNS + (["reply_parent_msg_id"] if keep_reply_key else [])
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def parse_viewers(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed heartbeats from JSON lines; text is kept exactly, Unicode included."""
    parsed = json_objects(lines, line).select(F.from_json(F.col(line), VIEWER_SCHEMA).alias("r"))
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in VIEWER_COLUMNS])


def event_info_text(lines: DataFrame) -> DataFrame:
    """Per chat line that is a JSON object: the ``event_info`` payload as JSON text (objects and
    arrays serialised, strings passed through, missing or null gives null)."""
    objs = json_objects(chat_file_lines(lines))
    return objs.select("path", "line_no",
                       F.from_json("line", "event_info string")["event_info"].alias("event_info"))


# --- Files -------------------------------------------------------------------------------

def folders(spark: SparkSession, root: str) -> list[str]:
    """``root``, and every folder below it whose name begins with ``_`` or ``.``: Spark reads these only when they
    are named, and landed files may lie in any folder."""
    found, todo = [root], [_hadoop(spark, root)]
    fs = todo[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while todo:
        for status in fs.listStatus(todo.pop()):
            if status.isDirectory():
                todo.append(status.getPath())
                if status.getPath().getName()[0] in "_.":
                    found.append(status.getPath().toString())
    return found


def _hadoop(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _reader(spark: SparkSession, glob: str):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)


def _lines(spark: SparkSession, glob: str, *roots: str) -> DataFrame:
    """The lines of all matching files as ``line``, by the splittable text source."""
    return _reader(spark, glob).option("lineSep", "\n").text([f for root in roots for f in folders(spark, root)]).withColumnRenamed("value", "line")


def read_chat_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Chat records from every ``chat_*.jsonl`` under ``root``, with a declared schema.

    Lines are read by the splittable text source, so one large file is still read by many
    tasks; the JSON object check drops blank, truncated and array lines.
    """
    return parse_chat(_lines(spark, CHAT_GLOB, root))


def read_chat_jsonl_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`read_chat_jsonl`, but the schema is inferred from every row (one extra pass),
    so a rare key that sampling would miss still becomes a column. ``event_info`` stays text."""
    reader = _reader(spark, CHAT_GLOB)
    inferred = (reader.option("samplingRatio", "1.0").option("mode", "DROPMALFORMED")
                .option("primitivesAsString", "false").json(folders(spark, root)).schema)
    fields = [T.StructField(f.name, T.StringType(), True) if f.name == "event_info" else f
              for f in inferred.fields if f.name != "_corrupt_record"]
    lines = _lines(spark, CHAT_GLOB, root)
    parsed = json_objects(lines).select(F.from_json("line", T.StructType(fields)).alias("r"))
    return parsed.select("r.*")


def read_viewers_jsonl(spark: SparkSession, *roots: str) -> DataFrame:
    """Heartbeats from every ``viewers_*.jsonl`` under the roots, read as one table, skipping
    the demo output file and bad lines."""
    lines = _lines(spark, VIEWER_GLOB, *roots).withColumn("path", F.col("_metadata.file_path"))
    return parse_viewers(viewer_file_lines(lines))


def file_lines(spark: SparkSession, root: str, glob: str = LANDED_GLOB) -> DataFrame:
    """(path relative to ``root``, line_no from 1, line) for every matching file under root.

    Large files are read in blocks by several tasks. A line's number is its place in its block plus the
    lines of the blocks before. A final newline does not start an extra line.
    """
    lines = _lines(spark, glob, root).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), "line",
        F.monotonically_increasing_id().alias("_id"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "_file", "_block", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(blocks, ["_file", "_block"]).select(
        _relative(spark, F.col("_file"), root).alias("path"), (F.col("_id") + F.col("_shift")).cast("long").alias("line_no"), "line")


def _relative(spark: SparkSession, file: Column, root: str) -> Column:
    """The part of a file's path below ``root``."""
    path = _hadoop(spark, root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    inside = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    return F.substr(file, F.instr(file, inside) + len(inside))


def land_bronze(spark: SparkSession, landing_root: str, bronze_root: str) -> DataFrame:
    """Copy every landed chat and heartbeat file under ``landing_root`` to ``bronze_root``,
    keeping relative paths and bytes. Returns (path, bytes) per copied file.

    The files are dealt over the tasks, which copy them through the Arrow filesystem layer (local, HDFS or
    object store alike) a few megabytes at a time, so a file can have any size.
    """
    files = _reader(spark, LANDED_GLOB).format("binaryFile").load(folders(spark, landing_root)).select(F.col("path").alias("source"))
    listed = files.withColumn("path", _relative(spark, F.col("source"), landing_root))
    target = uri(bronze_root.rstrip("/"))

    def copy(batches):
        from pyarrow import fs as pafs

        to, base = pafs.FileSystem.from_uri(target)
        for pdf in batches:
            sizes = []
            for source, path in zip(pdf["source"], pdf["path"]):
                origin, name = pafs.FileSystem.from_uri(uri(source))
                to.create_dir(f"{base}/{path}".rsplit("/", 1)[0], recursive=True)
                with origin.open_input_stream(name) as given, to.open_output_stream(f"{base}/{path}") as out:
                    sizes.append(0)
                    while block := given.read(COPIED):
                        out.write(block)
                        sizes[-1] += len(block)
            yield pdf[["path"]].assign(bytes=sizes)

    return listed.repartition("path").mapInPandas(copy, "path string, bytes long")


def uri(path: str) -> str:
    """``path`` with a scheme and, for local files, an empty host."""
    return "file://" + re.sub(r"^file:/*", "/", path) if path.startswith(("/", "file:")) else path


def register_bronze_chat(spark: SparkSession, root: str, name: str = "bronze_chat") -> None:
    """Register ``name`` as an external text table over the chat files under ``root``.

    Nothing is copied; each scan lists the folder again (after a refresh), so files landed
    later are seen.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=root, source="text",
                              recursiveFileLookup="true", pathGlobFilter=CHAT_GLOB)


def scan_bronze_chat(spark: SparkSession, name: str = "bronze_chat") -> DataFrame:
    """Typed chat records from the registered Bronze table (the 12 chat columns), with those in folders that a
    table's own scan leaves out."""
    spark.catalog.refreshTable(name)
    lines = spark.table(name).withColumnRenamed("value", "line")
    root = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]
    hidden = folders(spark, root)[1:]
    if hidden:
        lines = lines.union(_reader(spark, CHAT_GLOB).text(hidden))
    return parse_chat(lines, keep_reply_key=False)
