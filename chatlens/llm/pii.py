"""Personal data: fixed forms, and identifiers found by the words that introduce them.

E-mail and IP addresses, card and phone numbers have forms that can be stated. Other identifiers
(account numbers, tokens, passwords) have not, but texts introduce them alike: ``password=``,
``token: ``. Those contexts are learned from the corpus. What is known to be an identifier lends
its score to the contexts it occurs in, and a context lends its own to everything it introduces;
after a few turns the contexts with a high score mark identifiers nobody has listed.

How many contexts are learned depends on the corpus alone. They stay in a table, and tasks look up
``CONTEXTS`` of them at a time, so the size of what is sent has a fixed bound.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.corpus import add_columns, chunks, documents, staged

KINDS = ("email", "ip", "card", "phone", "identifier")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: A word with a digit, and what may introduce it: a word, then a colon or an equals sign.
VALUE = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z_]*+[0-9][A-Za-z0-9_]*+")
CONTEXT = re.compile(r"([^\W\d_]+)[\"']?\s?([:=])\s?[\"']?$")
CONTEXT_CHARS = 48
LEAST_VALUE = 6
#: Values known by their form alone: long and made of hexadecimal digits, some of them letters.
HEX = re.compile(r"(?=.*[a-fA-F])[0-9a-fA-F]{16,}")
TURNS = 3
CONFIDENT = 0.6
#: Different values that a context must introduce.
LEAST_VALUES = 3
CONTEXTS = 200_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1  # neither part can hold another @
        if begin < at and (m := DOMAIN.match(text, at + 1)):
            yield begin, m.end()
            free = m.end()
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    doubled = [d - 9 * (d > 9) for d in (2 * int(x) for x in digits[-2::-2])]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def known(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed forms: by kind, then start, in code points."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, m.start(), m.end()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255
                     for part in (p.lstrip("0") for p in m[0].split(".")))]
    found += [(2, m.start(), m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def introduced(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, context) of the values that a word and a colon or equals sign introduce."""
    if ":" not in text and "=" not in text:
        return
    for m in VALUE.finditer(text):
        if m.end() - m.start() >= LEAST_VALUE and (
                c := CONTEXT.search(text[max(0, m.start() - CONTEXT_CHARS):m.start()])):
            yield m.start(), m.end(), c[1].lower() + c[2]


def overlapping(found: list[tuple[int, int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch of the text overlaps one of the spans in ``found``."""
    by_start = sorted(found, key=lambda s: s[1])
    starts = [a for _, a, _ in by_start]
    furthest = list(accumulate((b for _, _, b in by_start), max, initial=0))
    return lambda a, b: furthest[bisect_left(starts, b)] > a


def spans(text: str, contexts: frozenset[str]) -> list[tuple[int, int, int]]:
    """The fixed forms, then the values of learned contexts that don't touch those."""
    found = known(text)
    taken = overlapping(found)
    return found + [(4, a, b) for a, b, context in introduced(text) if context in contexts and not taken(a, b)]


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch.column("text")):
            rows = []
            for text in part:
                if values := list(introduced(text)):
                    taken = overlapping(known(text))
                    rows += [(context, hashlib.sha256(text[a:b].encode()).hexdigest(),
                              bool(HEX.fullmatch(text, a, b)) or taken(a, b))
                             for a, b, context in values]
            context, value, seed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "context": pa.array(context, pa.string()), "value": pa.array(value, pa.string()),
                "seed": pa.array(seed, pa.bool_())})


def learned_contexts(docs: DataFrame) -> DataFrame:
    """``context``: those that introduce identifiers, by scores that go back and forth between
    contexts and the values they introduce. How common a context is doesn't matter."""
    found = docs.select("text").mapInArrow(_values, "context string, value string, seed boolean")
    edges = staged(found.groupBy("context", "value").agg(
        F.max("seed").cast("double").alias("seed")), "contexts")
    values = edges.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(TURNS):
        contexts = edges.join(values, "value").groupBy("context").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("weight"),
            F.count(F.lit(1)).alias("values"))
        values = edges.join(contexts.select("context", "weight"), "context").groupBy("value").agg(
            F.greatest(F.max("seed"), F.max("weight")).alias("score"))
    return staged(contexts.where((F.col("weight") >= CONFIDENT) & (F.col("values") >= LEAST_VALUES)).select(
        "context"), "learned-contexts")


def _marked(batches: Iterator[pa.RecordBatch], contexts: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [{context for _, _, context in introduced(text)} & contexts
                 for part in chunks(batch.column("text")) for text in part]
        more = [[*before, *new] for before, new in zip(batch.column("_contexts").to_pylist(), found)]
        yield add_columns(batch, _contexts=pa.array(more, pa.list_(pa.string())))


def marked(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``docs`` and ``_contexts``, the learned contexts that occur in each text."""
    docs = docs.withColumn("_contexts", F.array().cast("array<string>"))
    blocks = -(-contexts.count() // CONTEXTS)
    for block in range(blocks):
        mine = contexts.where(F.pmod(F.xxhash64("context"), F.lit(blocks)) == block)
        docs = docs.mapInArrow(partial(_marked, contexts=frozenset(row.context for row in mine.collect())), docs.schema)
    return docs


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = (text for part in chunks(batch.column("text")) for text in part)
        rows = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans(text, frozenset(contexts))]
                for text, contexts in zip(texts, batch.column("_contexts").to_pylist())]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, names)})


def _redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def clean(text: str | None, contexts: list[str]) -> str | None:
        out, at = [], 0
        for kind, a, b in sorted(spans(text or "", frozenset(contexts)), key=lambda s: s[1:]):
            if b > at:
                out += [text[at:a], f"<{KINDS[kind]}>" if a >= at else ""]
                at = b
        return text if not out else "".join([*out, text[at:]])

    for batch in batches:
        at = 0
        for part in chunks(batch.column("text")):
            own = batch.slice(at, len(part))
            texts = map(clean, own.column("text").to_pylist(), own.column("_contexts").to_pylist())
            yield add_columns(own.drop_columns(["_contexts"]), text=pa.array(texts, pa.string()))
            at += len(part)


def personal_data(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) in code points, by kind and start.
    A null or empty text has none."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked(docs.select("doc_id", "text"), contexts).mapInArrow(
        _found, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redacted(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets."""
    columns = docs.columns
    return marked(docs, contexts).mapInArrow(
        _redacted, docs.select(*[c for c in columns if c != "text"], "text").schema
    ).select(columns)


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = documents(spark, base_dir, "doc_id", "text")
    found = F.col("spans")
    told = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter(found, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(docs, learned_contexts(docs)).select(
        "doc_id", *[count(kind) for kind in KINDS[:4]],
        F.sha2(told(F.filter(found, lambda x: x.kind != KINDS[4])), 256).alias("base_sha256"),
        told(found).alias("spans"))
