"""Exact repeated passages: remove every byte that a string of ``WINDOW`` bytes covers which also
begins anywhere else, in the same document or another.

No suffix is compared with all others. Each window names an anchor: of the shorter strings in it,
the one with the smallest hash. Equal windows name the same anchor at the same distance, so only
windows around anchors that occur twice can repeat. Those are taken in runs of neighbours, told
apart by two hashes: if all bytes of a run occur elsewhere, all its windows repeat; if not even the
bytes common to its windows do, none does. What is left is cut into shorter runs, down to single
windows, so the work follows the edges of the passages and not their length. Counting hashes combines
before the shuffle, whatever the number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.corpus import discard, documents, staged

WINDOW = 400
ANCHOR_BITS = 7  # anchors are strings of 128 bytes
PLACES = WINDOW - (1 << ANCHOR_BITS) + 1
#: Lengths of the runs, each a multiple of the next, down to 1.
RUNS = (64, 8, 1)
#: A hash with more than one in so many rows is hot; there are fewer than that many.
HOT = 1000
#: Windows of a long text that are looked at together.
PART = 1 << 19
_random = np.random.default_rng(7)
_BYTES = _random.integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 1 << 63, 10).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any stretch of some bytes, put together from those of lengths 1, 2, 4 and so on."""

    def __init__(self, data: np.ndarray):
        self.size, self.levels = len(data), [_BYTES[data]]
        for power in range(9):
            half, step = self.levels[-1], 1 << power
            self.levels.append(half[:-step] * _FACTORS[power] + half[step:] if len(half) > step else half[:0])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        out, at = np.full(len(starts), length, np.uint64), starts
        for power in range(9, -1, -1):
            if length >> power & 1:
                out = out * _FACTORS[9] + self.levels[power][at]
                at = at + (1 << power)
        out = (out ^ out >> np.uint64(32)) * _FACTORS[8]
        return (out ^ out >> np.uint64(29)).view(np.int64)


def anchored(text: bytes) -> Iterator[tuple[int, Hashes, np.ndarray]]:
    """For each part of the text: where it begins, its hashes, and every window's anchor in it."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - WINDOW + 1, PART):
        hashes = Hashes(data[begin:begin + PART + WINDOW - 1])
        grams = hashes.of(np.arange(hashes.size - (1 << ANCHOR_BITS) + 1), 1 << ANCHOR_BITS).view(np.uint64)
        least = grams >> np.uint64(20) << np.uint64(20) | np.arange(len(grams), dtype=np.uint64)
        for power in range(8):
            least = np.minimum(least[:-(1 << power)], least[1 << power:])
        rest = PLACES - 256
        least = np.minimum(least[:-rest], least[rest:])
        yield begin, hashes, (least & np.uint64((1 << 20) - 1)).astype(np.int64)


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    for at in range(0, batch.num_rows, 64):
        part = batch.slice(at, 64)
        yield from zip(*(part.column(n).to_pylist() for n in names))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, places, grams = [], [], [np.zeros(0, np.int64)]
        for key, text in _rows(batch, "key", "text"):
            for begin, hashes, anchors in anchored(text):
                own = np.unique(anchors)
                grams.append(hashes.of(own, 1 << ANCHOR_BITS))
                places += (own + begin).tolist()
                keys += [key] * len(own)
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "place": pa.array(places, pa.int64()),
                                          "gram": np.concatenate(grams)})


UNIT = "id long, first long, last long, inner long, outer long, own long"


def _units(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """The undecided windows (``first`` to ``last``) in runs around their anchors, with the hashes
    of what all windows of the run have in common (``inner``) and of all its bytes (``outer``)."""
    for batch in batches:
        ids, columns = [], []
        for id_, text, places, todo in _rows(batch, "id", "text", "places", "todo"):
            places, marks = np.array(places, np.int64), np.zeros(len(text) + 1, np.int64)
            for x in todo:
                marks[x["first"]] += 1
                marks[x["last"] + 1] -= 1
            open_ = np.cumsum(marks) > 0
            for begin, hashes, anchors in anchored(text):
                live = np.flatnonzero(np.isin(anchors + begin, places) & open_[begin:begin + len(anchors)])
                group = (live - anchors[live]) // run + anchors[live] * PLACES * 2
                first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)])
                last = np.concatenate([first[1:], [len(live)]])[:len(first)] - 1
                low = (live[first] - anchors[live[first]]) // run * run + anchors[live[first]]  # the run's first window
                inner = hashes.of(low + run - 1, WINDOW - run + 1)
                whole = (low >= 0) & (low + run - 1 + WINDOW <= hashes.size)
                outer = np.where(whole, hashes.of(np.where(whole, low, 0), WINDOW + run - 1) if hashes.size >= WINDOW + run - 1 else 0, 0)
                ids += [id_] * len(first)
                columns.append((live[first] + begin, live[last] + begin, inner, outer, low + begin))
        first, last, inner, outer, own = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*columns)) if columns else [np.zeros(0, np.int64)] * 5
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "first": first, "last": last,
                                          "inner": inner, "outer": outer, "own": own})


def _repeated(units: DataFrame, column: str) -> DataFrame:
    """Hashes that stand at two places or more, and ``n``, how many rows have them; stored, as they are read twice."""
    place = F.xxhash64("id", "own")
    counted = units.groupBy(column).agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count(F.lit(1)).alias("n"))
    return staged(counted.where("a <> b").select(column, "n"), f"repeated-{column}")


def _marked(rows: DataFrame, total: int, hashes: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: whether ``hashes`` (a hash and its ``n``) has the one in ``column``.

    A passage that very many documents share must not gather in one task. The few hot hashes, those of more
    than one in ``HOT`` of the ``total`` rows, are broadcast, and their rows are dealt out by all they hold.
    """
    hot = hashes.where(F.col("n") > total / HOT).select(column, F.lit(True).alias("_hot"))
    known = hashes.select(F.col(column).alias("_at"), F.lit(True).alias("_known"))
    at = F.when(F.col("_hot"), F.xxhash64(*rows.columns)).otherwise(F.col(column))
    return rows.join(F.broadcast(hot), column, "left").withColumn("_at", at).join(known, "_at", "left").select(
        *rows.columns, F.coalesce("_hot", "_known", F.lit(False)).alias(name))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, kept, spans = [], [], []
        for key, text, found in _rows(batch, "key", "text", "found"):
            out, own, end = [], [], -1
            for x in sorted(found, key=lambda x: x["first"]):
                if x["first"] > end:
                    out.append(text[max(end, 0):x["first"]])
                    own.append({"start": x["first"], "end": 0})
                end = max(end, x["last"] + WINDOW)
                own[-1]["end"] = end
            keys.append(key)
            kept.append(b"".join([*out, text[max(end, 0):]]))
            spans.append(own)
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(keys, pa.binary()), "kept": pa.array(kept, pa.binary()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the text as bytes (null: none) and a ``key`` that equal texts share."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumn("text", data).withColumn("key", F.unhex(F.md5("text")))


def repeated_passages(texts: DataFrame) -> DataFrame:
    """For each distinct text that holds some: ``spans``, the bytes that strings of ``WINDOW`` bytes
    cover which begin elsewhere too, and ``kept``, the bytes that are left. ``texts`` comes from
    :func:`keyed`. Copies of a text count as one here; all their bytes repeat if they are long enough.
    """
    long = texts.select("key", "text").where(F.octet_length("text") >= WINDOW)
    places = staged(long.mapInArrow(_anchors, "key binary, place long, gram long"), "anchors")
    twice = staged(places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    near = _marked(places, places.count(), twice, "gram", "twice").where("twice").groupBy("key").agg(
        F.collect_set("place").alias("places"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.octet_length("text") - 1).cast("long").alias("last")))
    around = staged(long.dropDuplicates(["key"]).join(near, "key").withColumn("todo", everything).withColumn(
        "id", F.monotonically_increasing_id()), "around")
    discard(places, twice)
    found, todo = None, around
    for run in RUNS:
        units = staged(todo.mapInArrow(partial(_units, run=run), UNIT), f"runs-{run}")
        total = units.count()
        runs = units.select("id", "first", "last", "inner", "outer")
        again = _marked(runs, total, _repeated(units, "inner"), "inner", "again").where("again").drop("again")
        if run == 1:  # single windows: those that occur again repeat, and no other is left
            found = found.union(again.select("id", "first", "last"))
            break
        judged = staged(_marked(again, total, _repeated(units.where("outer <> 0"), "outer"), "outer", "all").select(
            "id", "first", "last", "inner", "all"), f"judged-{run}")
        discard(units)
        own = judged.where("all").select("id", "first", "last")
        found = own if found is None else found.union(own)
        # Decided runs go on where an undecided one may match a part of them.
        open_ = staged(judged.groupBy("inner").agg(F.count(F.lit(1)).alias("n"), F.bool_and("all").alias("all")).where(
            "not all").select("inner", "n"), f"open-{run}")
        left = _marked(judged.drop("all"), total, open_, "inner", "open").where("open").groupBy("id").agg(
            F.collect_list(F.struct("first", "last")).alias("todo"))
        todo = around.drop("todo").join(left, "id")
    spans = found.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return around.select("id", "key", "text").join(spans, "id").mapInArrow(
        _cut, "key binary, kept binary, spans array<struct<start: bigint, end: bigint>>")


def repeated_substrings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left."""
    texts = keyed(documents(spark, base_dir, "doc_id", "text"))
    rows = staged(texts.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.sha2("text", 256).alias("sha")), "texts")
    copies = rows.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("copied"))
    cut = repeated_passages(texts).select(
        "key", F.octet_length("kept").alias("n_kept"), F.size("spans").alias("n"), F.sha2("kept", 256).alias("kept_sha"))
    gone = F.col("copied") & (F.col("n_bytes") >= WINDOW)
    pick = lambda all_, some, none: F.when(gone, all_).otherwise(F.coalesce(some, none))
    return rows.join(copies.join(cut, "key", "left"), "key").select(
        "doc_id", "n_bytes",
        pick(F.col("n_bytes"), F.col("n_bytes") - F.col("n_kept"), F.lit(0)).cast("long").alias("n_removed"),
        pick(F.lit(1), F.col("n"), F.lit(0)).cast("long").alias("n_spans"),
        pick(F.sha2(F.lit(b""), 256), F.col("kept_sha"), F.col("sha")).alias("kept_sha256"))
