"""Benchmark decontamination: find documents that carry passages of test items.

Spaced seeds look at fixed positions of a window of words and skip the others, so a window still
matches when some of its words were replaced. The seeds of all items are hashed into an index; each
place of a document whose seed is in it is laid over the item, and the overlap counts when a stretch
of words agrees in at least ``SIMILARITY`` of its places.

The index is sent to every task. A benchmark with more than ``ITEMS`` items is worked through in
blocks of that many, each against all documents, so the size of what is sent has a fixed bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.corpus import add_columns, chunks, documents, staged

#: Words that must be laid over each other, or the whole item if it is shorter.
STRETCH = 13
SIMILARITY = 0.8
#: Masks by the words of a stretch. 1: the word counts, 0: it may differ. Whichever words are replaced,
#: as many as ``SIMILARITY`` allows, one of the stretch's masks fits somewhere between them.
MASKS = {
    2: ("11",),
    3: ("111",),
    4: ("1111",),
    5: ("1111", "10111", "11011", "11101"),
    6: ("1111", "11011"),
    7: ("11111", "110111", "111101"),
    8: ("110111", "111011"),
    9: ("1101111", "1111011"),
    10: ("111011", "1101011", "1110011"),
    11: ("1111011", "110001111", "1101100011"),
    12: ("1111011", "11001111", "11101011"),
    13: ("11110111", "1100111011", "11101001011"),
}
#: A single word is no passage; items with fewer words are left out.
LEAST_WORDS = 2
#: Benchmark items that are looked for at a time, and how often that is done before the rows are stored.
CHAINED = 4
ITEMS = 20_000
WORD = re.compile(r"\w+")
RESULT = ("item_id", "equal_words", "item_words")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Index:
    """Seeds of some benchmark items, and the items' words as numbers from 1."""

    def __init__(self, items: list[tuple[int, str]]):
        cut = [(item, w) for item, text in items if len(w := words(text)) >= LEAST_WORDS]
        self.ids = {w: i for i, w in enumerate(sorted({x for _, w in cut for x in w}), 1)}
        self.names = [item for item, _ in cut]
        self.items = [np.array([self.ids[x] for x in w], np.int64) for _, w in cut]
        self.factors = np.random.default_rng(1).integers(1, 1 << 62, 64).astype(np.uint64) | np.uint64(1)
        self.seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        by_mask: dict[str, list[int]] = {}
        for n, item in enumerate(self.items):
            for mask in MASKS[min(len(item), STRETCH)]:
                by_mask.setdefault(mask, []).append(n)
        for mask, members in by_mask.items():
            places = np.array([i for i, x in enumerate(mask) if x == "1"])
            found = [(h, n, at) for n in members for at, h in enumerate(self._hashes(self.items[n], places))]
            table = np.array(found, dtype=[("hash", np.uint64), ("item", np.int64), ("at", np.int64)])
            table.sort(order="hash")
            filled = np.zeros(1 << 20, bool)
            filled[table["hash"] >> np.uint64(44)] = True
            self.seeds.append((places, filled, table))

    def _hashes(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        count = max(len(ids) - int(places[-1]), 0)
        ids = ids.astype(np.uint64)
        return reduce(np.add, (ids[p:p + count] * self.factors[p] for p in places), np.zeros(count, np.uint64))

    def overlap(self, ids: np.ndarray, item: np.ndarray, shift: int) -> int:
        """Equal words of the item laid at ``shift``, 0 if no stretch of them is similar enough."""
        first, last = max(0, shift), min(len(ids), shift + len(item))
        same = np.zeros(len(item), np.int64)
        same[first - shift:last - shift] = ids[first:last] == item[first - shift:last - shift]
        size = min(STRETCH, len(item))
        sums = np.cumsum(np.concatenate([[0], same]))
        return int(sums[-1]) if (sums[size:] - sums[:-size]).max() >= SIMILARITY * size else 0

    def match(self, texts: list[str]) -> list[tuple[int, int, int] | None]:
        """For each text the item that it shares most words with: item, equal words, item's words."""
        found: list[tuple[int, int, int] | None] = [None] * len(texts)
        gap = np.zeros(64, np.int64)
        parts, starts, at = [], [], 0
        for text in texts:
            w = words(text)
            parts += [np.fromiter(map(self.ids.get, w, repeat(0)), np.int64, len(w)), gap]
            starts.append(at)
            at += len(w) + len(gap)
        joined, starts = np.concatenate([*parts, gap]), np.array(starts)
        tried = set()
        for places, filled, table in self.seeds:
            hashes = self._hashes(joined, places)
            for p in np.flatnonzero(filled[hashes >> np.uint64(44)]).tolist():
                low, high = np.searchsorted(table["hash"], hashes[p], "left"), np.searchsorted(table["hash"], hashes[p], "right")
                for _, n, q in table[low:high].tolist():
                    doc = int(np.searchsorted(starts, p, "right")) - 1
                    if (n, p - q) in tried:
                        continue
                    tried.add((n, p - q))
                    if equal := self.overlap(parts[2 * doc], self.items[n], p - q - int(starts[doc])):
                        best = (equal, -self.names[n], len(self.items[n]))
                        if found[doc] is None or best > found[doc]:
                            found[doc] = best
        return [x and (-x[1], x[0], x[2]) for x in found]


def _overlaps(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """Puts the index's best item in each row, unless an earlier index has found a better one."""
    better = lambda x: (x[1], -x[0]) if x and x[0] is not None else (0, 0)
    for batch in batches:
        found = [x for part in chunks(batch.column("text")) for x in index.match(part)]
        before = zip(*(batch.column(n).to_pylist() for n in RESULT))
        columns = zip(*(max(old, new or (None,) * 3, key=better) for old, new in zip(before, found)))
        columns = [pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 3
        yield add_columns(batch, **dict(zip(RESULT, columns)))


def _clean(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x for part in chunks(batch.column("text")) for x in index.match(part)]
        yield batch.filter(pa.array([x is None for x in found], pa.bool_()))


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """An index for every ``ITEMS`` items or so; items without an id or text are left out."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // ITEMS)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield Index([tuple(row) for row in mine.collect()])


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``contaminated``, and the item it shares most words with (the smallest
    id on ties), how many words are equal and how many the item has; null where there is none, as for a null or
    empty text. Items of two to four words must stand there whole."""
    table = docs.select("doc_id", "text", *[F.lit(None).cast("long").alias(n) for n in RESULT])
    for n, index in enumerate(indexes(benchmark), 1):
        table = table.mapInArrow(partial(_overlaps, index=index), table.schema)
        if n % CHAINED == 0:
            table = staged(table, "overlaps")
    return table.select("doc_id", F.col("item_id").isNotNull().alias("contaminated"), *RESULT)


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that carry a passage of ``benchmark``."""
    return reduce(lambda kept, index: kept.mapInArrow(partial(_clean, index=index), docs.schema),
                  indexes(benchmark), docs)


def benchmark_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")


def decontamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents carry a passage of the dataset's benchmark."""
    return overlaps(documents(spark, base_dir, "doc_id", "text"), benchmark_of(spark, base_dir))
