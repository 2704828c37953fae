"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from chatlens.llm import sharding, simhash, substrings
from chatlens.llm.components import components


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    got = dict(components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_bit_sliced_pairs(radius):
    r = random.Random(radius)
    seeds = [r.getrandbits(64) for _ in range(12)]
    values = np.array([s ^ sum(1 << r.randrange(64) for _ in range(r.randrange(5))) & (1 << 64) - 1
                       for s in seeds for _ in range(15)], np.uint64)
    groups = np.sort(np.array([r.randrange(4) for _ in values]))
    found = {(int(i), int(j)) for a, b in simhash.near_pairs(values, groups, radius) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if groups[i] == groups[j]
                     and int(values[i] ^ values[j]).bit_count() <= radius}


def test_near_duplicates(spark):
    r = random.Random(4)
    base = [[f"w{r.randrange(10 ** 6)}" for _ in range(300)] for _ in range(20)]
    texts = [" ".join(w[:k] + ["NEW"] + w[k + 1:]) for w in base for k in (5, 100, 200)] + [None, "", "One two", "one  TWO"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    prints = [simhash.fingerprint(t or "") for t in texts]
    want = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads over every link
        want = [min(want[j] for j, p in enumerate(prints) if ((p ^ q) & (1 << 64) - 1).bit_count() <= 3) for q in prints]
    got = {x.doc_id: x.component_id for x in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(want))
    kept = simhash.without_near_duplicates(docs.union(docs))
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(want)) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(spark):
    r = random.Random(5)
    text = lambda n: "".join(r.choice("abcdefgh é") for _ in range(n))
    shared, edge = text(900), "x" * 400
    texts = [text(500) + shared + text(30), shared[100:], text(10) + shared[:450] + text(600), "copy" * 200, "copy" * 200,
             None, "", text(399), "q" * 401, edge + text(50), text(700) + edge, text(300) + shared[200:620] + shared[500:880]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    size = substrings.WINDOW
    seen = Counter(b[i:i + size] for b in data for i in range(len(b) - size + 1))
    got = {x.key: bytes(x.kept) for x in substrings.repeated_passages(substrings.keyed(docs)).collect()}
    for x in substrings.keyed(docs).collect():
        b = bytes(x.text)
        gone = {p for i in range(len(b) - size + 1) if seen[b[i:i + size]] > 1 for p in range(i, i + size)}
        if b != b"copy" * 200:
            assert got.get(x.key, b) == bytes(c for p, c in enumerate(b) if p not in gone), x.doc_id


def test_shards_are_even_and_keep_copies_together(spark):
    r = random.Random(6)
    texts = ["same text"] * 900 + [f"{i} " * r.randrange(1, 60) for i in range(2000)] + ["pair"] * 100 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.numbered(sharding.assigned(sharding.measured(docs), 4)).collect()
    assert len(rows) == len(texts)
    for size in sharding.SIZES:
        sums = Counter()
        for x in rows:
            sums[x.shard] += x[size]
        assert len(sums) == 4 and max(sums.values()) < 1.1 * min(sums.values())
    assert len({x.shard for x in rows if texts[x.doc_id] == "pair"}) == 1
    for shard in range(4):
        slots = sorted(x.slot for x in rows if x.shard == shard)
        assert slots == list(range(len(slots)))
