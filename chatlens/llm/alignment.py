"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both token streams of a text cover the same bytes. Wherever a token of each ends at the same byte, the
streams are cut, and the tokens between two cuts form a group.

Texts are aligned in byte ranges, each on its own. A range yields a fragment: tokens up to its first cut,
which may belong to a group begun earlier, closed groups, and tokens behind its last cut, which wait for
what follows. Two neighbouring fragments make one: the open end of the first and the open beginning of the
second join, the rest stays. This operation is associative, so the fragments of a very long text are made
by many tasks and composed in a tree.

Neither tokenizer joins a space to what stands before it. A text is therefore encoded word by word, and the
tokens of words that return are remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.corpus import chunks, documents, staged
from chatlens.llm.words import Memory, WordTokenizer, byte_alphabet

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters from which a text is dealt out in parts; each part ends before the next space between letters.
PART = 1 << 16
#: Bytes of a range.
RANGE = 1 << 15
#: Fragments that one task composes at a time.
FAN = 16
#: Characters that are aligned at a time.
CHARS = 1 << 18
#: Documents that go to a worker at a time, as texts or as tokens, which take as much memory: the tokenizers, their
#: words and the counts of pairs need it themselves.
BATCH = 500
#: New words after which a worker forgets those that did not return.
WORDS = 150_000
#: Pairs of ids whose counts are sent to the tasks, the commonest first. The others are joined.
COMMON = 1 << 20
#: Links of a group that are listed one by one; larger groups are first counted by id.
LISTED = 256
#: An id pair as one number.
PAIR = 1 << 32
CUT = re.compile(r"(?<=\S) (?=\S)")
NAMES = ("a_tokens", "b_tokens")
SCORES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
FRAGMENT = "a_tokens array<int>, b_tokens array<int>"


@dataclass(frozen=True)
class Tokenizers:
    """The contents of a byte-level BPE file and of a SentencePiece model; they don't grow with data."""
    byte_level: bytes
    pieces: bytes


def read_tokenizers(folder: str | None = None, byte_file: str = BYTE_FILE, piece_file: str = PIECE_FILE) -> Tokenizers:
    """Both files from ``folder``, which defaults to ``TOKENIZER_DIR``. They are read here and sent to the tasks."""
    parts = []
    for name in (byte_file, piece_file):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            parts.append(file.read())
    return Tokenizers(*parts)


class Encoder:
    """Encodes words with both tokenizers: ids and the lengths of the tokens in bytes."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        from sentencepiece import SentencePieceProcessor

        self.byte_level = WordTokenizer(tokenizers.byte_level, lead=" ")
        self.pieces = SentencePieceProcessor(model_proto=tokenizers.pieces)
        bytes_of = {c: b for b, c in byte_alphabet().items()}
        vocabulary = json.loads(tokenizers.byte_level)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if set(token) <= bytes_of.keys():
                self.a_bytes[i] = bytes(map(bytes_of.__getitem__, token))
        names = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.lengths = [np.array(list(map(len, tokens)), np.int32) for tokens in (self.a_bytes, self.b_bytes)]
        self.words = Memory(self._encoded, WORDS)

    def _encoded(self, words: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """The ids of both tokenizers, or None where the tokens don't spell the word."""
        for word, a, b in zip(words, self.byte_level.ids(words), self.pieces.encode(words, num_threads=1)):
            same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b" " + word.encode()
            yield (array("i", a).tobytes(), array("i", b).tobytes()) if same else None

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, ...] | None]:
        """Ids and lengths in bytes of both tokenizers' tokens for each text; None for texts that don't align."""
        for words in self.words.of([CUT.split(t) if t else [] for t in texts]):
            if words and None not in words:
                a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in zip(*words))
                yield a, self.lengths[0][a], b, self.lengths[1][b]
            else:
                yield None


@cache
def encoder(tokenizers: Tokenizers) -> Encoder:
    """One per worker, with the words it has seen so far."""
    return Encoder(tokenizers)


def fragments(a_ids: np.ndarray, a_lengths: np.ndarray, b_ids: np.ndarray, b_lengths: np.ndarray,
              width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fragments of two token streams (ids and lengths in bytes) over the same bytes, one for each range of
    ``width`` bytes. A token belongs to the range in which it ends. A fragment holds the tokens of both streams as
    twice the id, plus one where a group ends: what stands before the first such mark may continue an earlier
    group, and what stands behind the last one stays open."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    edges = np.arange(width, int(a_ends[-1]) + width if len(a_ends) else 1, width)
    at_a, at_b = (np.append(0, np.searchsorted(ends, edges, side="right")) for ends in (a_ends, b_ends))
    for i in range(len(edges)):
        own_a, own_b = slice(at_a[i], at_a[i + 1]), slice(at_b[i], at_b[i + 1])
        cuts = np.intersect1d(a_ends[own_a], b_ends[own_b], assume_unique=True)
        tokens = []
        for ids, ends in ((a_ids[own_a], a_ends[own_a]), (b_ids[own_b], b_ends[own_b])):
            marked = (ids * 2).astype(np.int32)
            marked[np.searchsorted(ends, cuts)] += 1
            tokens.append(marked)
        yield tokens[0], tokens[1]


def composed(parts: Column) -> Column:
    """One fragment from an array of fragments in their order: the open end of each and the open beginning of the
    next form one group, as no mark stands between them."""
    return F.struct(*[F.flatten(parts[n]).alias(n) for n in NAMES])


def unmarked(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a whole text's tokens, and how many make up each group."""
    return tokens >> 1, np.diff(np.flatnonzero(tokens & 1), prepend=-1)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *parts]))


def _fragments(batches: Iterator[pa.RecordBatch], tokenizers: Tokenizers, width: int | None) -> Iterator[pa.RecordBatch]:
    """The fragments of each text, one for each range of ``width`` bytes (None: the whole text). A text
    that doesn't align has an empty one, not ``ok``."""
    coder = encoder(tokenizers)
    nothing = [np.zeros(0, np.int32)] * 2
    for batch in batches:
        at = 0
        for texts in chunks(batch.column("text"), CHARS):
            rows = []
            for i, streams in enumerate(coder.encode(texts), at):
                if streams:
                    found = fragments(*streams, width or int(streams[1].sum()))
                    rows += [(i, n, True, *f) for n, f in enumerate(found)]
                else:
                    rows.append((i, 0, False, *nothing))
            at += len(texts)
            index, number, ok, *found = zip(*rows)
            kept = {n: batch.column(n).take(pa.array(index)) for n in batch.schema.names if n != "text"}
            yield pa.RecordBatch.from_pydict(kept | {"number": pa.array(number, pa.int32()), "ok": pa.array(ok)}
                                             | dict(zip(NAMES, map(_lists, found))))


def _aligned_long(docs: DataFrame, tokenizers: Tokenizers, key: str) -> DataFrame:
    """The alignment of long texts: their parts are dealt over the tasks and their fragments composed in a
    tree, ``FAN`` at a time."""
    visible = r"[^\s\p{Z}\x1c-\x1f\x85]"
    pattern = rf"(?s).{{{PART},}}?(?<={visible})(?= {visible})|.+"
    parts = docs.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("part", "text"))
    # A part after the first begins with the space at which it was cut; encoding adds that space again.
    parts = parts.withColumn("text", F.when(F.col("part") > 0, F.substr("text", F.lit(2))).otherwise(F.col("text")))
    found = staged(parts.repartition("row", "part").mapInArrow(
        partial(_fragments, tokenizers=tokenizers, width=RANGE),
        f"row long, {key}, part int, number int, ok boolean, {FRAGMENT}"), "fragments", BATCH)
    order = Window.partitionBy("row").orderBy("part", "number")
    places = found.select("row", "part", "number", (F.row_number().over(order) - 1).alias("place"))
    level, last = found.join(places, ["row", "part", "number"]), places.agg(F.max("place")).first()[0] or 0
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("place", *NAMES))), lambda p: p.dropFields("place"))
    while True:
        level = level.groupBy("row", "doc_id", F.floor(F.col("place") / FAN).cast("int").alias("place")).agg(
            composed(pieces).alias("whole"), F.min("ok").alias("ok")).select("row", "doc_id", "place", "ok", "whole.*")
        last //= FAN
        if not last:
            return level.select("doc_id", *[F.when(F.col("ok"), F.col(n)).otherwise(F.array().cast("array<int>")).alias(n) for n in NAMES])


def aligned(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``doc_id`` and the tokens of both tokenizers (``a_tokens``, ``b_tokens``) for every text with a space before
    it: twice the id, plus one where a group ends, so the groups of both lists correspond in their order. A text
    that is null or empty, or that the tokens don't spell, has no tokens."""
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    long = F.length("text") > PART
    short = docs.select("doc_id", "text").where(~F.coalesce(long, F.lit(False))).mapInArrow(
        partial(_fragments, tokenizers=tokenizers, width=None), f"{key}, number int, ok boolean, {FRAGMENT}")
    return short.select("doc_id", *NAMES).union(_aligned_long(docs.select("doc_id", "text").where(long), tokenizers, key))


def links(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of ids that share a group, as numbers in order, and how often each occurs."""
    sizes = a_sizes.astype(np.int64) * b_sizes
    a_from, b_from = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    few = np.flatnonzero(sizes <= LISTED)
    group = np.repeat(few, sizes[few])
    nth = np.arange(len(group)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few])
    pairs = [a_ids[a_from[group] + nth // b_sizes[group]] * PAIR + b_ids[b_from[group] + nth % b_sizes[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(sizes > LISTED):
        a, a_times = np.unique(a_ids[a_from[g]:a_from[g] + a_sizes[g]], return_counts=True)
        b, b_times = np.unique(b_ids[b_from[g]:b_from[g] + b_sizes[g]], return_counts=True)
        pairs.append((a[:, None] * PAIR + b).ravel())
        times.append((a_times[:, None] * b_times).ravel())
    if len(pairs) == 1:
        return np.unique(pairs[0], return_counts=True)
    found, back = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, back, np.concatenate(times))
    return found, total


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The ids of both tokenizers and the sizes of the groups, for each row."""
    columns = [(batch.column(n).values.to_numpy(), batch.column(n).offsets.to_numpy()) for n in NAMES]
    for i in range(batch.num_rows):
        (a_ids, a_sizes), (b_ids, b_sizes) = (unmarked(v[at[i]:at[i + 1]].astype(np.int64)) for v, at in columns)
        yield a_ids, b_ids, a_sizes, b_sizes


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs and the number of documents that hold them, summed up over many documents at a time."""
    def summed() -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        return pa.RecordBatch.from_pydict({"pair": pairs, "docs": docs.astype(np.int64)})
    held, size = [], 0
    for batch in batches:
        for row in _arrays(batch):
            held.append(links(*row)[0])
            size += len(held[-1])
            if size > COMMON:
                yield summed()
                held, size = [], 0
    yield summed()


def pair_counts(alignment: DataFrame) -> DataFrame:
    """Every pair of ids that is linked anywhere (``a_id``, ``b_id``; ``pair`` is both in one number), in how many
    documents (``docs``), and whether no other pair of its ``a_id`` is in more (``best``)."""
    counts = staged(alignment.mapInArrow(_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")).select(
        "pair", F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(PAIR - 1).cast("int").alias("b_id"), "docs"), "pairs", BATCH)
    # One row per id of the first vocabulary.
    top = counts.groupBy("a_id").agg(F.max("docs").alias("top"))
    return counts.join(F.broadcast(top), "a_id").withColumn("best", F.col("docs") == F.col("top")).drop("top")


class _Names(dict):
    """The text of an id with the sign that follows it, by 4 times the id plus the sign's number."""

    def __missing__(self, code: int) -> str:
        name = self[code] = f"{code >> 2}{',|;'[code & 3]}"
        return name


_names = _Names()


def written(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """The groups as text, such as ``a1,a2|b1;a3|b2,b3``."""
    a_to, b_to = np.cumsum(a_sizes), np.cumsum(b_sizes)
    codes = np.zeros(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.repeat(b_to - b_sizes, a_sizes)] = a_ids * 4
    codes[np.arange(len(b_ids)) + np.repeat(a_to, b_sizes)] = b_ids * 4
    codes[a_to + b_to - b_sizes - 1] += 1
    codes[a_to + b_to - 1] += 2
    return "".join(map(_names.__getitem__, codes.tolist()))[:-1]


def _scored(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, docs: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for a_ids, b_ids, a_sizes, b_sizes in _arrays(batch):
            found, times = links(a_ids, b_ids, a_sizes, b_sizes)
            at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
            known = pairs[at] == found
            at, often = at[known], times[known]
            text = written(a_ids, b_ids, a_sizes, b_sizes)
            rows.append((len(a_ids), len(b_ids), len(a_sizes), int(times.sum()), int(often[best[at]].sum()), int(docs[at] @ often),
                         hashlib.sha256(text.encode()).hexdigest() if text else "", found[~known].tolist(), times[~known].tolist()))
        types = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int64())] * 2
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                         ["doc_id", *SCORES, "rare", "times"])


def compared(alignment: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: tokens of both kinds, groups, links (pairs of token occurrences in a group), links whose pair
    is the ``best`` of its first id, the sum of the pairs' counts over the links, and a digest of the groups.
    ``counts`` comes from :func:`pair_counts`. The ``COMMON`` pairs in most documents are looked up in the
    tasks, all others by a join."""
    common = counts.select("pair", "docs", "best").orderBy(F.desc("docs"), "pair").limit(COMMON).toArrow().sort_by("pair")
    pairs, docs, best = (common.column(c).to_numpy() for c in ("pair", "docs", "best"))
    if not len(pairs):
        pairs, docs, best = np.array([-1]), np.array([0]), np.array([False])
    key = f"doc_id {alignment.schema['doc_id'].dataType.simpleString()}"
    found = staged(alignment.mapInArrow(
        partial(_scored, pairs=pairs, docs=docs, best=best),
        f"{key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, "
        "rare array<long>, times array<long>").withColumn("row", F.monotonically_increasing_id()), "scored", BATCH)
    rare = found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("link")).select(
        "row", F.col("link.rare").alias("pair"), "link.times")
    more = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("docs") * F.col("times")).alias("_sum"))
    plus = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return found.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "_best"), plus("count_sum", "_sum"), "groups_sha256")


def alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the byte-level and the piece vocabulary agree on every document."""
    alignment = staged(aligned(documents(spark, base_dir, "doc_id", "text"), read_tokenizers()), "aligned", BATCH)
    return compared(alignment, pair_counts(alignment))
