"""License scan: which texts repeat the wording of a known license.

An exact set-similarity join between stretches of text and license templates. A stretch may begin at
any word and goes on over line breaks, since licenses are mostly wrapped. It matches when it holds at
least ``CONTAINED`` of a template's words. It has ``REACH`` times the template's length: licenses
share most of their words, so over a longer stretch one would pass for another. Words are ordered by
how often the corpus uses them, the rarest first. Then a matching text must hold one of the template's
first few words (prefix filter). Most texts hold none of those rare words and are never compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.corpus import chunks, documents

CONTAINED = 0.8
#: Length of a stretch, in lengths of the template that it is compared with.
REACH = 2
#: Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences that stand in the licenses themselves or in the notices they ask for.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "licensed under the GNU General Public License, version",
    "gpl-terms": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit-notice": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd-terms": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "cc-notice": "This work is licensed under a Creative Commons Attribution License",
}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text: str) -> list[str]:
    """Runs of letters, digits and anything beyond ASCII; only A to Z are lower-cased."""
    return WORD.findall(text.lower() if text.isascii() else text.translate(CAPITALS))


VOCABULARY = frozenset(w for t in TEMPLATES.values() for w in words(t))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uses: Counter = Counter()
        for part in chunks(batch.column("text")):
            for text in part:
                uses.update(VOCABULARY.intersection(words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(uses), pa.string()),
                                          "n": pa.array(list(uses.values()), pa.int64())})


def word_order(docs: DataFrame) -> dict[str, int]:
    """The templates' words by the number of documents that use them, the rarest first."""
    uses = docs.select("text").mapInArrow(_uses, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = {row.word: row.n for row in uses.collect()}  # one row per template word at most
    return {w: i for i, w in enumerate(sorted(VOCABULARY, key=lambda w: (counted.get(w, 0), w)))}


def together(text: list[str], tokens: frozenset[str], reach: int) -> int:
    """The most of ``tokens`` that occur within ``reach`` words of the text."""
    places = [(at, word) for at, word in enumerate(text) if word in tokens]
    held: Counter = Counter()
    first = most = 0
    for at, word in places:
        held[word] += 1
        while places[first][0] <= at - reach:
            left = places[first][1]
            held[left] -= 1
            if not held[left]:
                del held[left]
            first += 1
        most = max(most, len(held))
    return most


class Templates:
    """The templates as sets, found by their first words in the corpus's word order."""

    def __init__(self, order: dict[str, int]):
        self.by_word: dict[str, list[tuple[str, frozenset[str], int, int]]] = {}
        for label, text in TEMPLATES.items():
            tokens = sorted(set(words(text)), key=order.__getitem__)
            needed = math.ceil(CONTAINED * len(tokens))
            for word in tokens[:len(tokens) - needed + 1]:
                self.by_word.setdefault(word, []).append((label, frozenset(tokens), needed, REACH * len(words(text))))

    def scan(self, text: list[str]) -> dict[str, float]:
        """The templates that the text repeats, and the largest part of their words in one stretch."""
        found: dict[str, float] = {}
        if self.by_word.keys().isdisjoint(text):
            return found
        held = set(text)
        for label, tokens, needed, reach in {t for word in held & self.by_word.keys() for t in self.by_word[word]}:
            if len(tokens & held) >= needed and (most := together(text, tokens, reach)) >= needed:
                found[label] = most / len(tokens)
        return found


def places(w: list[str]) -> list[tuple[int, str]]:
    """(first word, label) of each place where a phrase's words follow each other."""
    ends, at = [], -1
    while True:
        try:
            at = w.index("license", at + 1)
        except ValueError:
            return ends
        ends += [(at - len(p) + 1, label) for phrase, label in PHRASES.items()
                 if (p := phrase.split()) == w[max(0, at - len(p) + 1):at + 1]]


FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def _scanned(batches: Iterator[pa.RecordBatch], order: dict[str, int]) -> Iterator[pa.RecordBatch]:
    templates = Templates(order)
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    for batch in batches:
        rows = []
        for part in chunks(batch.column("text")):
            for text in part:
                w = words(text)
                base, found = places(w), templates.scan(w)
                labels, starts = {label for _, label in base}, [at for at, _ in base]
                rows.append((len(w), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(labels)), ",".join(sorted(labels | found.keys())),
                             max([float(bool(base)), *found.values()])))
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {
            n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def licenses(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of license phrases (number, first and last word), their
    labels, the labels with those of matching templates, and ``score``: 1 with a phrase, else the
    largest part of a template found in one stretch. A null or empty text has none of them."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scanned, order=word_order(docs)), f"doc_id {kind}, {FIELDS}")


def licenses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and wording in every document."""
    return licenses(documents(spark, base_dir, "doc_id", "text"))
