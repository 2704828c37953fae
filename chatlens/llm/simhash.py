"""Near duplicates by SimHash: fingerprints of word shingles, linked at a few differing bits.

Fingerprints within ``radius`` bits agree on all but ``radius`` of six blocks of bits, so every link
is found among fingerprints that share some three blocks. Those are compared bit-sliced: each bit of
a run of fingerprints is stored as one plane, the planes of the run and of the run moved by some
places are combined with XOR, and carry-save counters add up the differing bits of all pairs at
once. A run is given up as soon as every pair in it is over the radius.

Equal fingerprints are joined before anything is compared, and a task reports a spanning tree of
what it has linked rather than all pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.components import components
from chatlens.llm.corpus import chunks, documents, staged

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Fingerprints that are compared in one go; more under one key are compared part against part.
RUN = 4096


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = list(zip(*(words[i:] for i in range(size)))) or [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)),
                         np.uint64, len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over = 2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)
    return int(np.packbits(over, bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text, size) for part in chunks(batch.column("text")) for text in part]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                          "fingerprint": pa.array(found, pa.int64())})


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each whole text; null counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, size=size),
                                                    f"doc_id {kind}, fingerprint long")


def _planes(values: np.ndarray) -> list[np.ndarray]:
    """For moves of 0 to 7 places: a row of packed bits for each of the 64 bits."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return [np.packbits(bits[:, move:], axis=1, bitorder="little") for move in range(8)]


def near_pairs(values: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of values in the same group with at most ``radius`` differing bits.
    ``groups`` is sorted."""
    planes, counters = _planes(values), max(radius.bit_length(), 1)
    start = (1 << counters) - 1 - radius  # so that the counters run over just beyond the radius
    for move in range(1, len(values)):
        near = np.packbits(groups[:-move] == groups[move:], bitorder="little")
        if not near.any():
            return
        size, at = len(near), move // 8
        sums = [np.full(size, 255 * (start >> k & 1), np.uint8) for k in range(counters)]
        for bit in range(64):
            carry = planes[0][bit, :size] ^ planes[move % 8][bit, at:at + size]
            for k in range(counters):
                sums[k], carry = sums[k] ^ carry, sums[k] & carry
            near &= ~carry
            if bit % 8 == 7 and not near.any():
                break
        else:
            found = np.flatnonzero(np.unpackbits(near, bitorder="little"))
            yield found, found + move


def _merged(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels (the position of each one's root) after joining i with j."""
    while (apart := labels[i] != labels[j]).any():
        i, j, root = i[apart], j[apart], np.arange(len(labels))
        a, b = labels[i], labels[j]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while (root != root[root]).any():
            root = root[root]
        labels = root[labels]
    return labels


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Joins what is near within each group. Rows come sorted by group; the last group of a batch
    waits for the next one."""
    def joined(values, groups, nodes):
        labels = np.arange(len(values))
        for i, j in near_pairs(values, groups, radius):
            labels = _merged(labels, i, j)
        own = np.flatnonzero(labels != np.arange(len(values)))
        return pa.RecordBatch.from_pydict({"u": nodes[own], "v": nodes[labels[own]]})

    empty = np.zeros(0, np.int64)
    held = (empty, empty, empty)
    for batch in batches:
        new = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("fingerprint", "run", "node")]
        held = [np.concatenate(pair) for pair in zip(held, new)]
        if len(held[1]) and (cut := int(np.searchsorted(held[1], held[1][-1]))):
            yield joined(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    yield joined(*held)


def _masks(radius: int) -> list[int]:
    """The bits of every choice of blocks that a pair within the radius may agree on."""
    ends = np.cumsum(BLOCKS).tolist()
    blocks = [((1 << end) - 1) ^ ((1 << (end - size)) - 1) for size, end in zip(BLOCKS, ends)]
    full = [sum(choice) for choice in combinations(blocks, len(BLOCKS) - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in full]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (u, v) that connect every two nodes whose fingerprints differ in at most ``radius``
    bits, directly or over others. ``prints`` has one row per fingerprint, with its ``node``."""
    if not 0 <= radius < len(BLOCKS):
        raise ValueError(f"radius must be from 0 to {len(BLOCKS) - 1}")
    keyed = prints.select("node", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks(radius)])).alias("mask", "key"))
    shared = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / RUN)
    part = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = keyed.join(shared, ["mask", "key"]).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "node", "fingerprint", F.xxhash64(
            "mask", "key", F.least("part", "other"), F.greatest("part", "other")).alias("run"))
    return dealt.repartition("run").sortWithinPartitions("run").mapInArrow(
        partial(_links, radius=radius), "u long, v long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id that can be reached over
    fingerprints at most ``radius`` bits apart, the document itself included. Ids are integers;
    a document without an id takes part, but never gives a group its name."""
    prints = staged(fingerprints(docs, size), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")), "nodes")
    found = components(links(nodes.where("node is not null"), radius))
    named = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id. Of rows with the
    same id one stays; rows without an id all stay, as nothing can tell them apart."""
    kept = near_duplicates(docs, size, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        docs.columns).union(docs.where("doc_id is null"))


def simhash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint, as 16 hex digits, and the group of every document."""
    found = near_duplicates(documents(spark, base_dir, "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
