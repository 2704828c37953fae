"""Language-model scores from a probabilistic suffix tree over characters, and a word baseline.

Common characters are one symbol of the tree, all others are spelled with several.
The tree keeps a context of up to ``DEPTH`` symbols when it is frequent and what follows it
differs enough from what follows the shorter context. Each distribution is smoothed with that of the
shorter one. The tree becomes an automaton whose state is the longest context a text ends with, so
scoring is one look-up per character. A context must make up ``FREQUENT`` of the training text, which
bounds the tree whatever the size of the corpus; its counts come from all training documents.

The word baseline scores each word by its add-one smoothed frequency. Frequent words are a bounded
number and are looked up in the task; the others are joined with the counts of the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.automaton import code_points, stretches
from chatlens.llm.corpus import chunks, documents, held_out, staged

DEPTH = 4
FREQUENT = 1 / 50_000
#: Least gain of a context over the shorter one: its count times the divergence, in nats.
GAIN = 20.0
#: Weight of the shorter context's distribution, in counts.
SMOOTHING = 5.0
#: Symbols of six bits: 0 is a text's end (and what stands before it), 1 to 62 spell the characters.
SYMBOLS, END, PAD = 64, 0, 63
#: Characters that are one symbol, and how many symbols begin a spelling of 2, 3 and 5. That is enough for all of Unicode.
SINGLE, SPELLINGS = 56, ((2, 3), (3, 2), (5, 1))
#: Words looked up in the task: at most one over this share of all tokens.
FREQUENT_WORD = 1 / 500_000
STOP = b"\n"  # the token at the end of a text; no word can be this


class Alphabet:
    """Spells every character in six-bit symbols; A to Z count as lower case. The commonest characters are one
    symbol, the others several, fewer if they are common. No spelling begins another, so different texts stay different."""

    def __init__(self, counts: dict[int, int]):
        self.seen = np.array(sorted(counts, key=lambda c: (-counts[c], c)), np.int64)

    def _spelled(self) -> np.ndarray:
        """The symbols of every code point, filled up with zeros."""
        order = np.concatenate([self.seen, np.setdiff1d(np.arange(0x110000), self.seen)])
        table = np.zeros((0x110000, SPELLINGS[-1][0]), np.uint8)
        at, first = 0, 1
        for length, begins in ((1, SINGLE), *SPELLINGS):
            own = order[at:at + begins * (PAD - 1) ** (length - 1)]
            rest = np.arange(len(own))
            for place in range(length - 1, 0, -1):
                rest, digit = np.divmod(rest, PAD - 1)
                table[own, place] = digit + 1
            table[own, 0] = first + rest
            at, first = at + len(own), first + begins
        table[65:91] = table[97:123]
        return table

    def codes(self, text: str) -> np.ndarray:
        """The text's symbols, with one end."""
        if not hasattr(self, "_map"):
            self._map = self._spelled()
            self._first = self._map[:, 0].copy()
        points = code_points(text)
        symbols = self._first[points]
        if len(symbols) and symbols.max() > SINGLE:
            symbols = self._map[points]
            symbols = symbols[symbols > 0]
        return np.append(symbols, np.uint8(END))

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k not in ("_map", "_first")}


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = np.zeros(0x110000, np.int64)
        for part in chunks(batch.column("text")):
            total += np.bincount(code_points("".join(part)), minlength=0x110000)
        total[97:123] += total[65:91]
        total[65:91] = 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"code": seen, "n": total[seen]})


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _grams(batches: Iterator[pa.RecordBatch], alphabet: Alphabet) -> Iterator[pa.RecordBatch]:
    """``DEPTH`` symbols and the next one, packed, with counts; summed up as far as the task goes."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for part in chunks(batch.column("text")):
            codes = [alphabet.codes(t) for t in part]
            flat = np.concatenate([x for c in codes for x in (np.full(DEPTH, END, np.uint8), c)]).astype(np.int64)
            packed = np.zeros(len(flat) - DEPTH, np.int64)
            for i in range(DEPTH + 1):
                packed = packed << 6 | flat[i:i + len(packed)]
            ends = np.cumsum([len(c) + DEPTH for c in codes])[:-1]
            own = np.ones(len(packed), bool)  # not those that reach over into the next text
            own[(ends[:, None] - np.arange(1, DEPTH + 1)).reshape(-1)] = False
            new, n = np.unique(packed[own], return_counts=True)
            keys, counts = _summed(np.concatenate([keys, new]), np.concatenate([counts, n]))
            if len(keys) > 4_000_000:
                yield pa.RecordBatch.from_pydict({"gram": keys, "n": counts})
                keys, counts = keys[:0], counts[:0]
    yield pa.RecordBatch.from_pydict({"gram": keys, "n": counts})


def frequent_contexts(grams: DataFrame) -> list[tuple[int, int, int, int]]:
    """(length, context, next symbol, count) of every context that is frequent enough. At most
    ``DEPTH / FREQUENT`` contexts qualify."""
    least = FREQUENT * (grams.agg(F.sum("n")).first()[0] or 0)
    levels = None
    for size in range(DEPTH + 1):
        level = grams.select(F.lit(size).alias("size"), F.col("gram").bitwiseAND(F.lit((1 << 6 * (size + 1)) - 1)).alias("gram"), "n")
        levels = level if levels is None else levels.union(level)
    counts = levels.groupBy("size", "gram").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("gram", 6))
    often = counts.groupBy("size", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= least)
    table = counts.join(often.select("size", "context"), ["size", "context"]).select(
        "size", "context", F.col("gram").bitwiseAND(F.lit(SYMBOLS - 1)).alias("next"), "n").toArrow()
    return list(zip(*(table.column(c).to_pylist() for c in ("size", "context", "next", "n"))))


class Tree:
    """The kept contexts as an automaton: next state and log10 probability by state and symbol."""

    def __init__(self, alphabet: Alphabet, counted: list[tuple[int, int, int, int]]):
        self.alphabet = alphabet
        counts: dict[tuple[int, int], np.ndarray] = {(0, 0): np.zeros(SYMBOLS)}
        for size, context, symbol, n in counted:
            counts.setdefault((size, context), np.zeros(SYMBOLS))[symbol] = n
        shorter = lambda s: (s[0] - 1, s[1] & ((1 << 6 * (s[0] - 1)) - 1))
        root = counts[0, 0] + 1
        root[PAD] = 0
        chance, kept = {(0, 0): root / root.sum()}, {(0, 0)}
        for state in sorted(counts)[1:]:
            n, parent = counts[state], chance[shorter(state)]
            own = n / n.sum()
            seen = n > 0
            if n.sum() * (own[seen] * np.log(own[seen] / parent[seen])).sum() >= GAIN:
                chance[state] = (n + SMOOTHING * parent) / (n.sum() + SMOOTHING)
                kept.add(state)
            else:
                chance[state] = parent
        self.contexts = len(kept)
        # States: what is kept, and how its contexts begin and end, so that each can be reached.
        states = set(kept)
        for size, context in kept:
            states |= {(b - a, context >> 6 * (size - b) & ((1 << 6 * (b - a)) - 1))
                       for a in range(size) for b in range(a + 1, size + 1)}
        order = sorted(states)
        rows = {s: i * SYMBOLS for i, s in enumerate(order)}
        self.moves = np.zeros((len(order), SYMBOLS), np.int32)
        self.logs = np.zeros((len(order), SYMBOLS), np.float32)
        for i, state in enumerate(order):
            # The shorter context's moves hold wherever no longer context continues this one.
            if state[0]:
                self.moves[i] = self.moves[rows[shorter(state)] // SYMBOLS]
            if state[0] < DEPTH:
                for symbol in range(SYMBOLS):
                    if to := rows.get((state[0] + 1, state[1] << 6 | symbol)):
                        self.moves[i, symbol] = to
            at = state
            while at not in chance:
                at = shorter(at)
            with np.errstate(divide="ignore"):
                self.logs[i] = np.log10(chance[at])
        self.logs[:, PAD] = 0
        self.moves, self.logs = self.moves.reshape(-1), self.logs.reshape(-1)

    def score(self, texts: list[str]) -> np.ndarray:
        """The log10 probability of each text with its end."""
        grid, owner = stretches([self.alphabet.codes(t) for t in texts], DEPTH, END, PAD)
        return np.bincount(owner, self._run(grid), len(texts))

    def _run(self, grid: np.ndarray) -> np.ndarray:
        state, total = np.zeros(grid.shape[1], np.int32), np.zeros(grid.shape[1])
        for step, symbols in enumerate(grid):
            at = state + symbols
            if step >= DEPTH:
                total += self.logs.take(at)
            state = self.moves.take(at)
        return total


def learned_tree(train: DataFrame) -> Tree:
    """The tree of all texts in ``train``."""
    texts = train.select("text")
    codes = texts.mapInArrow(_characters, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    alphabet = Alphabet({row.code: row.n for row in codes})  # a row per character at most
    grams = texts.mapInArrow(partial(_grams, alphabet=alphabet), "gram long, n long")
    return Tree(alphabet, frequent_contexts(staged(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams")))


def _tokens(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), STOP]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def told():
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()),
                                           "n": pa.array(list(counts.values()), pa.int64())})

    for batch in batches:
        for part in chunks(batch.column("text")):
            for text in part:
                counts.update(_tokens(text))
            if len(counts) > 500_000:
                yield told()
                counts.clear()
    yield told()


def word_counts(train: DataFrame) -> DataFrame:
    """How often each word occurs in ``train``, and the end of a text."""
    return train.select("text").mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


SCORED = ("n_tokens long, known long, logs double, score double, "
          "rare array<struct<word: binary, times: bigint>>")


def _scored(batches: Iterator[pa.RecordBatch], tree: Tree, frequent: dict[bytes, float]) -> Iterator[pa.RecordBatch]:
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
    for batch in batches:
        rows, scores = [], []
        for part in chunks(batch.column("text")):
            scores.append(tree.score(part))
            for text in part:
                tokens = _tokens(text)
                logs = [x for x in map(frequent.get, tokens) if x is not None]
                rare = Counter([t for t in tokens if t not in frequent]) if len(logs) < len(tokens) else {}
                rows.append((len(tokens), len(logs), sum(logs), [{"word": w, "times": n} for w, n in rare.items()]))
        size, known, logs, rare = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.array(size, pa.int64()),
            "known": pa.array(known, pa.int64()), "logs": pa.array(logs, pa.float64()),
            "score": np.concatenate([np.zeros(0), *scores]), "rare": pa.array(rare, rare_type)})


def scored(docs: DataFrame, train: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in ``train``), ``train_tokens``,
    ``base_score`` (the words' add-one log10 probability) and ``score`` (the tree's, of the text's
    characters). A null or empty text consists of its end; without training text every token is
    unknown and the baseline is 0."""
    counts = staged(word_counts(train), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = {bytes(r.word): float(np.log10(r.n + 1)) for r in counts.where(
        F.col("n") >= FREQUENT_WORD * total).collect()}
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(docs.select("doc_id", "text").mapInArrow(
        partial(_scored, tree=learned_tree(train), frequent=frequent), f"doc_id {kind}, {SCORED}"
    ).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = rows.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    return rows.drop("rare").join(rare, "row", "left").na.fill(0, ["more", "more_logs"]).select(
        "doc_id", "n_tokens", (F.col("known") + F.col("more")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score")


def is_held_out(doc_id: Column) -> Column:
    return held_out(doc_id, 7, 2)


def language_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    docs = documents(spark, base_dir, "doc_id", "text")
    return scored(docs, docs.where(~is_held_out(F.col("doc_id")))).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
