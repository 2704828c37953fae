"""Crawling landed files: which fields and JSON types their records really hold.

Every record is looked at, so a rare key or a value of another type isn't missed as it is by a sample.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import stage_parquet
from chatlens.sources.landing import CHAT_FILE, file_name, landed_file_lines

JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def _no_json(name: str):
    raise ValueError(name)


def fields_of(line: str) -> list[tuple[str, str]] | None:
    """The different (field, JSON type) pairs of a record in order, or None if ``line`` isn't a JSON object. A field is the path of
    keys from the top, joined by dots. Objects are entered, arrays aren't; of a repeated key the last value counts."""
    try:
        record = json.loads(line, parse_int=float, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict):
        return None
    found, todo = set(), [("", record)]
    while todo:
        above, value = todo.pop()
        for key, inner in value.items():
            # Half a surrogate pair is valid in JSON but not in a column of text.
            field = above + key.encode("utf-8", "replace").decode()
            found.add((field, JSON_TYPES[type(inner)]))
            if isinstance(inner, dict):
                todo.append((field + ".", inner))
    return sorted(found)


def crawl(lines: DataFrame, quarantine: str) -> DataFrame:
    """Per kind of file, field and JSON type: how many records hold it, and the smallest path of one that does.

    ``lines`` (``path``, ``line_no``, ``line``) are those of landed files. What is neither blank nor a JSON object is written to folder
    ``quarantine``. Most records have the same fields, so equal sets of fields are counted before they are taken apart.
    """
    shape = F.udf(fields_of, "array<struct<field: string, json_type: string>>", useArrow=True)
    kind = F.when(file_name(F.col("path")).rlike(CHAT_FILE), "chat").otherwise("viewers")
    read = landed_file_lines(lines).where(~F.col("line").rlike(r"\A\s*\z")).select(
        kind.alias("kind"), "path", "line_no", "line", shape("line").alias("fields"))
    seen = stage_parquet(read.withColumn("line", F.when(F.col("fields").isNull(), F.col("line"))), "crawled")
    seen.where(F.col("fields").isNull()).select("path", "line_no", "line").write.mode("overwrite").parquet(quarantine)
    shapes = seen.where(F.col("fields").isNotNull()).groupBy("kind", "fields").agg(
        F.count(F.lit(1)).alias("records"), F.min("path").alias("first_path"))
    return shapes.select("kind", F.inline("fields"), "records", "first_path").groupBy("kind", "field", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_path").alias("first_path"))
