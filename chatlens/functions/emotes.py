"""Cutting emote names out of message text at the positions given by the emote tag.

A tag looks like ``id:start-end,start-end/id:start-end``. Offsets are zero-based code points
with the end inclusive. Rules:

* a null or empty tag gives ``[]``;
* groups are split on ``/``; a group without ``:`` is skipped and its id is ignored;
* the part after the first ``:`` is split on ``,``; a span that is not two integers ``s-e`` is
  skipped on its own;
* a span cuts ``text[s .. e]``, clipped at the end of the text; a span starting past the text,
  or ending before it starts, yields ``''``, which is kept;
* names follow tag order and keep repeats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One span: two non-negative integers around a single dash, spaces and a plus sign allowed.
SPAN_PATTERN = r"^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$"
# Offsets beyond this many digits are treated as "past any text" rather than parsed.
_MAX_DIGITS = 12
_HUGE = 10 ** _MAX_DIGITS


def _offset(digits: Column) -> Column:
    value = F.ltrim(digits, F.lit("0"))
    return F.when(F.length(value) > _MAX_DIGITS, F.lit(_HUGE)).otherwise(F.coalesce(value.try_cast("long"), F.lit(0)))


def emote_names(text: Column, tag: Column) -> Column:
    """``array<string>`` of emote names cut from ``text`` by ``tag`` (null text reads as '')."""
    body = F.coalesce(text, F.lit(""))
    tag = F.coalesce(tag, F.lit(""))
    n = F.char_length(body).cast("long")
    groups = F.filter(F.split(tag, "/"), lambda g: F.instr(g, ":") > 0)
    # The part after the first ':' of each group, cut without a regex.
    span_lists = F.transform(groups, lambda g: F.split(g.substr(F.instr(g, ":") + 1, F.lit(1 << 30)), ","))
    spans = F.filter(F.flatten(span_lists), lambda p: p.rlike(SPAN_PATTERN))

    def cut(span: Column) -> Column:
        # A valid span has exactly one '-': split on it instead of matching the pattern again.
        # Once validated, dropping the sign and blanks leaves only the digits.
        parts = F.split(F.translate(span, "+ \t\n\r\f", ""), "-")
        start = F.least(_offset(F.get(parts, 0)), n)
        stop = F.least(_offset(F.get(parts, 1)) + 1, n)
        length = F.greatest(stop - start, F.lit(0))
        return body.substr((start + 1).cast("int"), length.cast("int"))

    return F.transform(spans, cut)


def non_empty(names: Column) -> Column:
    """Drop the ``''`` names that out-of-range spans produce."""
    return F.filter(names, lambda x: x != "")
