"""Tokenizing word by word: every word is encoded once, as long as it keeps returning."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

#: A word of Latin letters that no normal form changes, with a full stop or comma behind it or none.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

#: Words that are computed at a time, as their results take much more memory until they are stored.
SLICE = 4096


def byte_alphabet() -> dict[int, str]:
    """The characters by which byte-level vocabularies write bytes: printable Latin-1 characters stand for
    themselves, the other bytes follow in order from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Memory:
    """Computes a result for every word once, as long as the word keeps returning.

    At most about twice ``limit`` words are held: when there are ``limit`` new ones, those that have not
    returned since the last time are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int) -> None:
        self.compute, self.limit = compute, limit
        self.recent: dict = {}
        self.earlier: dict = {}

    def of(self, texts: list[list[str]]) -> list[list]:
        """The results for the words of each text."""
        every = set().union(*texts)
        if len(self.recent) > self.limit:
            self.recent, self.earlier = {}, self.recent
        missing = every.difference(self.recent)
        self.recent.update((w, self.earlier[w]) for w in missing if w in self.earlier)
        new = list(missing.difference(self.recent))
        for at in range(0, len(new), SLICE):
            self.recent.update(zip(new[at:at + SLICE], self.compute(new[at:at + SLICE])))
        return [list(map(self.recent.__getitem__, words)) for words in texts]


class WordTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library for single words, with ``lead`` before each.

    A plain word is one piece for the vocabulary (and its full stop another), so it goes there directly;
    all other words go through the tokenizer's own rules.
    """

    def __init__(self, file: bytes, lead: str = "", lower: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.encode_special_tokens = True
        self.model, self.lead, self.lower = self.tokenizer.model, lead, lower
        self.alphabet = byte_alphabet()
        self.signs = {"": []} | {s: self.tokenizer.encode(s, add_special_tokens=False).ids for s in ".,"}

    def ids(self, words: list[str]) -> list[list[int]]:
        out, others = [], []
        for i, word in enumerate(words):
            plain = PLAIN.fullmatch(word)
            if plain:
                letters = self.lead + (plain[1].lower() if self.lower else plain[1])
                if self.lead or not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(self.alphabet)
                out.append([t.id for t in self.model.tokenize(letters)] + self.signs[plain[2]])
            else:
                others.append(i)
                out.append([])
        for i, coded in zip(others, self.tokenizer.encode_batch_fast(
                [self.lead + words[i] for i in others], add_special_tokens=False)):
            out[i] = coded.ids
        return out
