"""Packing: put documents into as few training sequences of a fixed length as possible.

Which documents share a sequence depends on their lengths alone, and there are no more lengths than a
sequence has tokens. So the pieces are counted by length, a plan is made for these counts, and every piece
finds its place by its length and its number among the pieces of that length.

The plan comes from bin completion: the longest piece left is put into a new sequence, which is completed
in one of the ways that no other way dominates, the fullest first. A way is dominated if one longer piece fits
in the place of some of its pieces. A branch is given up as soon as its waste reaches that of the best
plan so far; best-fit packing of what is left gives such a plan at every step. A way is used as often as
the counts allow, so the plan stays small however many documents there are.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.corpus import chunks, documents, staged
from chatlens.llm.words import Memory, WordTokenizer
from chatlens.operators.sequence import numbered

TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens of a sequence.
CAPACITY = 2048
#: The id behind every document.
END = 0
#: New words after which a worker forgets those that did not return.
WORDS = 400_000
#: Completed sequences after which the search for a better plan ends.
STEPS = 3000
#: Ways to complete a sequence that are looked at, and those among them that are tried.
LOOKED_AT, BRANCHES = 200, 8
#: Completed sequences from one best-fit packing of the rest to the next.
REFIT = 20
BLANK = re.compile(r"[ \n\r\t]+")


class Encoder:
    """Token ids of words as little-endian 32-bit numbers, each word encoded once."""

    def __init__(self, tokenizer: bytes) -> None:
        coder = WordTokenizer(tokenizer, lower=True)
        self.words = Memory(lambda words: (array("i", ids).tobytes() for ids in coder.ids(words)), WORDS)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. The tokenizer drops white space, so no token spans two words."""
        return list(map(b"".join, self.words.of(list(map(BLANK.split, texts)))))


@cache
def encoder(tokenizer: bytes) -> Encoder:
    """One per worker, with the words it has seen so far."""
    return Encoder(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """The tokenizer file from ``folder``, which defaults to ``TOKENIZER_DIR``; it is sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    coder, end, width = encoder(tokenizer), np.array([END], "<u4").tobytes(), 4 * capacity
    for batch in batches:
        at = 0
        for texts in chunks(batch.column("text")):
            rows = []
            for i, ids in enumerate(coder.encode(texts), at):
                ids += end
                rows += [(i, n, b // 4, len(ids[b:b + width]) // 4, ids[b:b + width]) for n, b in enumerate(range(0, len(ids), width))]
            at += len(texts)
            index, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(index)), *[pa.array(c, t) for c, t in zip(
                    columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]],
                ["doc_id", "piece", "start", "length", "ids"])


def pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of every document and an end id, cut only where they exceed ``capacity``: ``doc_id``, ``piece``
    (from 0), ``start`` (tokens before it), ``length`` and ``ids`` (little-endian 32-bit numbers). A null or
    empty text is one piece that holds the end id."""
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, tokenizer=tokenizer, capacity=capacity),
        f"doc_id {key}, piece int, start long, length long, ids binary")


#: The lengths in a sequence, longest first, each with how often it occurs.
Filling = tuple[tuple[int, int], ...]


def _sums(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """The lengths up to ``room`` that are left, ascending, each with the sums (as bits) of what can be put
    together from it and the shorter ones."""
    bits, mask, found = 1, (1 << room + 1) - 1, []
    for length in np.flatnonzero(counts[:room + 1]).tolist():
        for _ in range(min(int(counts[length]), room // length)):
            more = bits | bits << length & mask
            if more == bits:
                break
            bits = more
        found.append((length, bits))
    return found


def _exact(counts: np.ndarray, sums: list[tuple[int, int]], total: int) -> Iterator[Filling]:
    """All fillings that sum up to ``total``, those with the longest pieces first."""
    def down(i: int, left: int) -> Iterator[Filling]:
        """Goes one call deeper only for a length that is used: there may be thousands of lengths."""
        if not left:
            yield ()
        while left and i >= 0:
            length = sums[i][0]
            below = sums[i - 1][1] if i else 1
            for n in range(min(int(counts[length]), left // length), 0, -1):
                if below >> left - n * length & 1:
                    for rest in down(i - 1, left - n * length):
                        yield ((length, n), *rest)
            if not below >> left & 1:
                break
            i -= 1
    if sums and sums[-1][1] >> total & 1 or not total:
        yield from down(len(sums) - 1, total)


def _dominated(counts: np.ndarray, filling: Filling, free: int) -> bool:
    """Whether one piece that is left out fits in the place of some shorter ones of ``filling``."""
    single, several = 0, 0
    for length, n in filling:
        for _ in range(n):
            several |= (several | single) << length
            single |= 1 << length
    used = dict(filling)
    out = sum(1 << length for length in np.flatnonzero(counts).tolist() if counts[length] > used.get(length, 0))
    return any(out >> d & (several if d == 0 else several | single) for d in range(free + 1))


def completions(counts: np.ndarray, room: int, waste: int) -> Iterator[Filling]:
    """The ways to fill ``room`` with the pieces in ``counts`` (their number by length) that leave at most ``waste``
    free and that no other way dominates, the fullest first, among the first ``LOOKED_AT``."""
    sums = _sums(counts, room)
    ways = chain.from_iterable(((free, filling) for filling in _exact(counts, sums, room - free))
                               for free in range(min(waste, room) + 1))
    return (filling for free, filling in islice(ways, LOOKED_AT) if not _dominated(counts, filling, free))


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, Filling]]:
    """Sequences (how many, lengths) that each begin with the longest piece left and take the longest that fits."""
    left, plan = {int(x): int(counts[x]) for x in np.flatnonzero(counts)}, []
    lengths = sorted(left)
    while lengths:
        room, filling, i = capacity, [], len(lengths)
        while room and (i := bisect_right(lengths, room, hi=i)):
            i -= 1
            filling.append((lengths[i], min(left[lengths[i]], room // lengths[i])))
            room -= lengths[i] * filling[-1][1]
        times = min(left[length] // n for length, n in filling)
        for length, n in filling:
            left[length] -= n * times
            if not left[length]:
                lengths.pop(bisect_left(lengths, length))
        plan.append((times, tuple(filling)))
    return plan


def _use(counts: np.ndarray, filling: Filling, most: int | None = None) -> int:
    """Takes ``filling`` out of ``counts`` as often as possible, or ``most`` times."""
    times = min([int(counts[length]) // n for length, n in filling] + ([most] if most else []))
    for length, n in filling:
        counts[length] -= n * times
    return times


def _number(plan: list[tuple[int, Filling]]) -> int:
    return sum(times for times, _ in plan)


def planned(counts: np.ndarray, capacity: int = CAPACITY, steps: int = STEPS) -> list[tuple[int, Filling]]:
    """Sequences for pieces of every length (``counts[length]`` of them): how many sequences hold which lengths.
    The search ends when no plan can be better, or after ``steps`` completed sequences."""
    total = int(counts @ np.arange(len(counts)))
    fewest = max(-(-total // capacity), int(counts[capacity // 2 + 1:].sum()))
    best = _best_fit(counts, capacity)

    def ways(left: np.ndarray, waste: int) -> Iterator[tuple[int | None, Filling]]:
        """How a new sequence with the longest piece left can be filled: each way as often as possible, then once."""
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        merged = []
        for filling, _ in zip(completions(rest, capacity - longest, waste), range(BRANCHES)):
            own = dict(filling)
            own[longest] = own.get(longest, 0) + 1
            merged.append(tuple(sorted(own.items(), reverse=True)))
            yield None, merged[-1]
        yield from ((1, filling) for filling in merged if min(int(left[x]) // n for x, n in filling) > 1)

    # Every level of the stack: the pieces left, the plan up to there, its waste, and the ways still to try.
    allowed = lambda: (_number(best) - 1) * capacity - total
    stack = [(counts.copy(), [], 0, None)]
    while stack and steps and _number(best) > fewest:
        left, plan, waste, options = stack.pop()
        if options is None:
            if not left.any():
                continue
            options = ways(left, allowed() - waste)
        option = next(options, None)
        if option is None or waste > allowed():
            continue
        stack.append((left, plan, waste, options))
        steps -= 1
        after = left.copy()
        times = _use(after, option[1], option[0])
        longer = [*plan, (times, option[1])]
        spent = waste + times * (capacity - sum(length * n for length, n in option[1]))
        if spent <= allowed():
            if len(longer) % REFIT == 0 or after.sum() <= REFIT:
                best = min(best, longer + _best_fit(after, capacity), key=_number)
            stack.append((after, longer, spent, None))
    return best


def _placed(batches: Iterator[pa.RecordBatch], keys: np.ndarray, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``keys``: length and first number of every entry, ascending; ``entries``: first number, how often the length
    stands in a sequence, the first sequence, and the place of the first piece there."""
    for batch in batches:
        length, number = (batch.column(n).to_numpy().astype(np.int64) for n in ("length", "number"))
        first, each, sequence, offset = entries[np.searchsorted(keys, length << SHIFT | number, side="right") - 1].T
        nth = number - first
        columns = {n: batch.column(n) for n in batch.schema.names if n not in ("number", "sequence_id", "offset")}
        yield pa.RecordBatch.from_pydict(columns | {"sequence_id": sequence + nth // each, "offset": offset + nth % each * length})


#: Bits for the number of a piece among those of its length.
SHIFT = 48


def packed(table: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` (from 0) and ``offset`` (where the piece begins there) to pieces with ``doc_id``, ``piece``
    and a ``length`` of 1 to ``capacity``, for as few sequences as the search finds. Every sequence is filled
    from 0 without gaps. Columns called sequence_id or offset are replaced."""
    rows = staged(table.drop("number", "sequence_id", "offset"), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    # One row per length.
    for length, count in rows.groupBy("length").count().collect():
        counts[length] = count
    entries, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, filling in planned(counts, capacity):
        offset = 0
        for length, each in filling:
            entries.append((length << SHIFT | int(used[length]), int(used[length]), each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    order = [F.col(c) for c in rows.columns if c != "length"]
    fields = [f for f in rows.schema.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return numbered(rows, order, by=["length"], out="number", start=0).mapInArrow(
        partial(_placed, keys=table[:, 0], entries=table[:, 1:]), f"{schema}, sequence_id long, offset long")


def sequences(table: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and the ``ids`` of its pieces in their order (32-bit numbers,
    little-endian), from what :func:`packed` returns for pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return table.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    found = pieces(documents(spark, base_dir, "doc_id", "text"), read_tokenizer())
    return packed(found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
