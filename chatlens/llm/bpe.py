"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

A text is first cut into pieces (words with their leading space, digit runs, runs of other signs,
white space, English contractions), and each piece is merged on its own. The cut is made without a
regular expression. Every character becomes one of nine symbols, a symbol is a transition function
on eight states, and composing functions is associative. So the state before every character comes
from a scan: blocks of characters are composed side by side, the block totals are scanned the same
way, and the results are combined. The symbols generate a small closed set of functions, so one
table look-up composes two of them.

Pieces repeat a lot, so their ids are cached, and merging runs once per distinct piece.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chatlens.llm.corpus import add_columns, chunks, documents, with_fields

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose ids a worker remembers; at the limit it starts over.
CACHED_PIECES = 400_000
#: Characters scanned at a time; a longer text carries its state over.
WINDOW = 1 << 20
BLOCK = 64

# Symbols. SHORT and LONG: an apostrophe before s, t, m, d or before re, ve, ll. SPACE and BLANK:
# the last white-space character before something else, a space or another one.
LETTER, NUMBER, SIGN, SHORT, LONG, WHITE, SPACE, BLANK, BREAK = range(9)
# States: what the next character may continue. PREFIX: a space that joins what follows.
FRESH, LETTERS, NUMBERS, SIGNS, WHITES, PREFIX, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at the symbol."""
    if symbol == BREAK:
        return FRESH, True
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH, ONE_LEFT)[state == TWO_LEFT], False
    if symbol in (SPACE, BLANK):
        return (PREFIX, FRESH)[symbol == BLANK], True
    run = {LETTER: LETTERS, NUMBER: NUMBERS, WHITE: WHITES}.get(symbol, SIGNS)
    if state == run or state == PREFIX and run != WHITES:
        return run, False
    return {SHORT: ONE_LEFT, LONG: TWO_LEFT}.get(symbol, run), True


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closed set of transition functions (a row each, the symbols' own first), how they
    compose, and where pieces begin by state and symbol."""
    known = {f: i for i, f in enumerate(dict.fromkeys(
        tuple(_step(s, x)[0] for s in range(8)) for x in range(9)))}
    own = [known[tuple(_step(s, x)[0] for s in range(8))] for x in range(9)]
    found = list(known)
    for f in found:
        for g in list(known)[:9]:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(found)
                found.append(h)
    assert len(found) <= 16, "two functions must fit one byte"
    compose = np.zeros((16, 16), np.uint8)
    for i, f in enumerate(found):
        compose[i, :len(found)] = [known[tuple(g[s] for s in f)] for g in found]
    begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])
    return np.array(found, np.uint8), compose.reshape(-1), begins.reshape(-1), np.array(own, np.uint8)


#: Letters and numbers of Unicode 16, which Python's own tables don't list yet: first and last.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B),
    (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1),
    (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D),
    (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139),
    (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or SIGN for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)),
                        np.uint8, 0x110000)
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[[9, 10, 11, 12, 13, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    return table


def _symbols(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """The symbol of every code point; ``breaks`` are the positions between texts."""
    out = _classes()[codes]
    out[breaks] = BREAK
    white = np.flatnonzero(out == WHITE)
    last = white[(white + 1 < len(out))]
    last = last[~np.isin(out[last + 1], (WHITE, BREAK))]
    ticks = np.flatnonzero(codes == 0x27)
    out[last] = np.where(codes[last] == 0x20, SPACE, BLANK)
    after = np.concatenate([codes, np.zeros(2, codes.dtype)])
    one, two = after[ticks + 1], after[ticks + 2]
    out[ticks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    long = np.zeros(len(ticks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    out[ticks[long]] = LONG
    return out


def _states(functions: np.ndarray, start: int) -> np.ndarray:
    """The state after each function, applied one after the other from ``start``."""
    table, compose, _, _ = _functions()
    if len(functions) <= BLOCK:
        out = np.empty(len(functions), np.uint8)
        for i, f in enumerate(functions.tolist()):
            out[i] = start = table[f, start]
        return out
    rows = -(-len(functions) // BLOCK)
    grid = np.resize(functions, rows * BLOCK).reshape(rows, BLOCK).T.copy()
    for i in range(1, BLOCK):
        np.take(compose, grid[i - 1] << 4 | grid[i], out=grid[i], mode="clip")
    before = np.concatenate([[start], _states(grid[-1], start)[:-1]]).astype(np.uint8)
    return table.reshape(-1).take(grid << 3 | before).T.reshape(-1)[: len(functions)]


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of texts joined by one character each, whose
    positions are ``breaks``; those positions count as pieces of their own."""
    symbols = _symbols(codes, breaks)
    _, _, begins, own = _functions()
    state, found = FRESH, []
    for at in range(0, len(symbols), WINDOW):
        part = symbols[at:at + WINDOW]
        after = _states(own[part], state)
        before = np.concatenate([np.array([state], np.uint8), after[:-1]])
        found.append(np.flatnonzero(begins.take(before * np.uint8(9) + part)) + at)
        state = int(after[-1])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class Vocabulary(dict):
    """Piece of text -> its ids as little-endian int32 bytes; filled on demand."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.names = {rank: str(rank) for rank in self.tokens}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(self.merge(piece.encode()), "<i4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Joins the neighbours of lowest rank, the leftmost first, until none has a rank."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        cuts = self._merge_long(piece) if len(piece) > 200 else self._merge_short(piece)
        return [self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_short(self, piece: bytes) -> list[int]:
        """Looks through all pairs for each merge, which is quickest for words."""
        rank, none, cuts = self.ranks.get, len(self.ranks) + 1, list(range(len(piece) + 1))
        pairs = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) != none:
            i = pairs.index(least)
            del pairs[i], cuts[i + 1]
            if i < len(pairs):
                pairs[i] = rank(piece[cuts[i]:cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], none)
        return cuts

    def _merge_long(self, piece: bytes) -> list[int]:
        """Keeps the pairs in a queue, so that a piece of any length takes n log n steps."""
        rank, size = self.ranks.get, len(piece)
        ends, prior = {i: i + 1 for i in range(size)}, list(range(-1, size))
        queue = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = ends.get(i)
            if middle is None or ends.get(middle) != end:
                continue  # one of the two has been joined to something else since
            del ends[middle]
            ends[i] = end
            if end < size:
                prior[end] = i
                if (r := rank(piece[i:ends[end]])) is not None:
                    heapq.heappush(queue, (r, i, ends[end]))
            if i and (r := rank(piece[prior[i]:end])) is not None:
                heapq.heappush(queue, (r, prior[i], end))
        return [*sorted(ends), size]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(codes, breaks)
        last = np.searchsorted(starts, breaks).tolist()
        starts, out, first = starts.tolist(), [], 0
        for end in last:
            cut = starts[first:end + 1]
            out.append(np.frombuffer(b"".join(
                [self[joined[a:b]] for a, b in zip(cut, cut[1:])]), "<i4"))
            first = end + 1
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def vocabulary(ranks: bytes) -> Vocabulary:
    """One vocabulary per worker, with what it has cached so far."""
    return Vocabulary(ranks)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file (a token in base64 and its rank per line) from ``folder``, which defaults to
    ``TOKENIZER_DIR``. It is read once here and sent to the tasks; it does not grow with data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *parts]))


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, text: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks)
    sizes = np.zeros(max(words.tokens) + 1, np.int32)
    sizes[list(words.tokens)] = [len(t) for t in words.tokens.values()]
    for batch in batches:
        at = 0
        for part in chunks(batch.column(text)):
            ids = words.encode(part)
            starts = [np.cumsum(sizes[i], dtype=np.int32) - sizes[i] for i in ids]
            yield add_columns(batch.slice(at, len(part)), ids=_lists(ids), starts=_lists(starts))
            at += len(part)


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks)
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            yield add_columns(part, decoded=pa.array(
                [words.decode(ids or []) for ids in part.column("ids").to_pylist()], pa.binary()))


def _digests(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    words = vocabulary(ranks)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        rows = []
        for part in chunks(batch.column("text")):
            for ids in map(np.ndarray.tolist, words.encode(part)):
                rows.append((len(ids), sha(" ".join(map(words.names.__getitem__, ids)).encode()),
                             sha(words.decode(ids))))
        count, coded, decoded = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.array(count, pa.int64()),
            "ids_sha256": pa.array(coded, pa.string()),
            "decoded_sha256": pa.array(decoded, pa.string())})


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Adds ``ids`` (token ids of the whole text) and ``starts`` (the byte at which each token
    begins). A null or empty text has no tokens; columns called ids or starts are replaced."""
    return docs.mapInArrow(partial(_encode, ranks=ranks, text=text),
                           with_fields(docs, "ids array<int>, starts array<int>"))


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``: the bytes of the tokens in ``ids``, empty for null ids."""
    return tokens.mapInArrow(partial(_decode, ranks=ranks), with_fields(tokens, "decoded binary"))


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encodes every text, decodes the ids again, and returns digests of both per document, to
    compare a corpus with another tokeniser's output without storing the tokens."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digests, ranks=ranks),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
        "ids_sha256 string, decoded_sha256 string")


def byte_bpe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document under the 50k byte-level vocabulary."""
    return round_trip(documents(spark, base_dir, "doc_id", "text"), read_ranks())
