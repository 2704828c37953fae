"""Telling JSON objects from text that only looks like one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; false for null. An object may repeat a key.

    The JSON functions stop at the end of the first value. As the first of two values in an array, and with
    a brace at its end, a text with anything behind the object no longer passes for one.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<map<string,string>>", STRICT)
    return F.coalesce((F.size(parsed) == 2) & parsed[0].isNotNull()
                      & F.rtrim(text, F.lit(" \t\r\n")).endswith("}"), F.lit(False))
