"""Language identification by cross-parsing: how well one language's text is spelled from another's.

For each language a suffix automaton holds every substring of some labelled text. A document is
parsed against each of them into the longest pieces that occur there; a language it is written in
needs the fewest pieces. No features are chosen and nothing is tuned per language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatlens.llm.automaton import code_points, stretches
from chatlens.llm.corpus import chunks, documents, held_out

#: The labelled text that is learned, in characters: of each language, and of all of them.
LANGUAGE_CHARS, ALL_CHARS = 32_768, 1 << 19
#: It is taken from the beginnings of so many documents of a language.
EXCERPTS = 64
SYMBOLS = 64
UNKNOWN = "und"
_PIECE = 1 << 30


def suffix_automaton(codes: list[int]) -> np.ndarray:
    """Transitions (states by symbols) between the classes of substrings of ``codes``; state 0 is
    the empty string and -1 means that a string does not occur."""
    moves, link, length = [[-1] * SYMBOLS], [-1], [0]
    last = 0
    for c in codes:
        new = len(moves)
        moves.append([-1] * SYMBOLS)
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and moves[at][c] < 0:
            moves[at][c] = new
            at = link[at]
        if at < 0:
            continue
        to = moves[at][c]
        if length[to] > length[at] + 1:
            moves.append(moves[to].copy())
            length.append(length[at] + 1)
            link.append(link[to])
            copy = len(moves) - 1
            link[to] = copy
            while at >= 0 and moves[at][c] == to:
                moves[at][c] = copy
                at = link[at]
            to = copy
        link[new] = to
    return np.array(moves, np.int32)


class Model:
    """One parsing table per language; everything outside the commonest letters is one symbol."""

    def __init__(self, texts: dict[str, str]):
        self.names = sorted(texts)
        letters = Counter(c for t in texts.values() for c in t.lower() if c.isalpha())
        common = sorted(letters, key=lambda c: (-letters[c], c))[:SYMBOLS - 1]
        self.symbols = {ord(x): i for i, c in enumerate(common, 1) for x in (c, c.upper()) if len(x) == 1}
        self.tables = [self._table(texts[name]) for name in self.names]

    def codes(self, text: str) -> np.ndarray:
        if not hasattr(self, "_map"):
            self._map = np.zeros(0x110000, np.uint8)
            self._map[list(self.symbols)] = list(self.symbols.values())
        return self._map[code_points(text)]

    def _table(self, text: str) -> np.ndarray:
        """Where each state and symbol lead (as a row's offset), marked where a piece ends: the next
        one then begins with that symbol."""
        moves = suffix_automaton(self.codes(text).tolist())
        again = np.maximum(moves[0], 0) * SYMBOLS | _PIECE
        return np.where(moves >= 0, moves * SYMBOLS, again).astype(np.int32).reshape(-1)

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "_map"}

    def pieces(self, texts: list[str]) -> np.ndarray:
        """Pieces per character of each text (a row) in each language."""
        codes = [self.codes(t) for t in texts]
        grid, owner = stretches(codes, 0, 0, 0)
        size = np.array([len(c) for c in codes])
        lengths = np.minimum(size[owner] - (np.arange(len(owner)) - np.searchsorted(owner, owner)) * 256, 256)
        longest = np.argsort(-lengths, kind="stable")
        grid, lengths = grid[:, longest], lengths[longest]
        live = np.searchsorted(-lengths, -np.arange(grid.shape[0]), "left")
        out = np.empty((len(texts), len(self.names)))
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for symbols, n in zip(grid, live.tolist()):
                to = table.take(state[:n] + symbols[:n])
                count[:n] += to >> 30
                state[:n] = to & (_PIECE - 1)
            out[:, k] = np.bincount(owner[longest], count, len(texts)) / np.maximum(size, 1)
        return out

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language with the fewest pieces (the first by name on ties), and by what part it
        needs fewer than the next one."""
        if not self.names:
            return [(UNKNOWN, 0.0)] * len(texts)
        found = []
        for text, row in zip(texts, self.pieces(texts)):
            if not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            best = int(np.argmin(row))
            rest = np.delete(row, best).min(initial=np.inf)
            found.append((self.names[best], 1.0 if np.isinf(rest) else float(1 - row[best] / rest)))
        return found


def learn(docs: DataFrame) -> Model:
    """A model of the languages in ``lang``. Reads the beginnings of ``EXCERPTS`` documents per
    language, those with the smallest hash of their id; rows without text or lang teach nothing."""
    known = docs.where("lang is not null and text is not null and length(text) > 0")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return Model({})
    chars = min(LANGUAGE_CHARS, max(ALL_CHARS // len(counts), 1024))
    # A hash picks a few times as many rows as are needed, so that only those are sorted.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 8.0 * EXCERPTS / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    picked = known.withColumn("place", place).where(F.col("place") < share[F.col("lang")]).select(
        "lang", "place", F.substring("text", 1, 8 * chars // EXCERPTS).alias("text"))
    first = Window.partitionBy("lang").orderBy("place", "text")
    texts: dict[str, str] = {}
    for row in picked.withColumn("n", F.row_number().over(first)).where(F.col("n") <= EXCERPTS).orderBy("lang", "n").collect():
        texts[row.lang] = (texts.get(row.lang, "") + row.text[:2 * chars // EXCERPTS] + " ")[:chars]
    return Model(texts)


def _predicted(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x for part in chunks(batch.column("text")) for x in model.predict(part)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "lang_pred": pa.array([x[0] for x in found], pa.string()),
            "score": pa.array([x[1] for x in found], pa.float64())})


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` (``und`` without text or letters) and ``score``, from 0 to 1."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predicted, model=model), f"doc_id {kind}, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    return held_out(doc_id, 3, 1)


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    train = documents(spark, base_dir, "doc_id", "text", "lang").where(~is_held_out(F.col("doc_id")))
    return identified(documents(spark, base_dir, "doc_id", "text"), learn(train)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
