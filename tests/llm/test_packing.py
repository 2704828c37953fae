"""Packing into sequences: whole coverage, gapless places, and the fewest sequences on small cases."""

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm import packing

TEXTS = [None, "", "  \n", "one two three", "Grüße, Straße. ΣΊΣΥΦΟΣ İstanbul", "don't 12 34,5 ###. a.b", "été ﬁ \x1c 　 x",
         "<|endoftext|> word", "long text again and again. " * 60, "long text again and again. " * 60, "no" * 500]


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way."""
    @cache
    def bins(left):
        if not left:
            return 0
        def fill(rest, room, start):
            yield rest
            for i in range(start, len(rest)):
                if rest[i] <= room and (i == start or rest[i] != rest[i - 1]):
                    yield from fill(rest[:i] + rest[i + 1:], room - rest[i], i)
        return 1 + min(bins(rest) for rest in set(fill(left[1:], capacity - left[0], 0)))
    return bins(tuple(sorted(lengths, reverse=True)))


def test_fewest_sequences_on_small_cases():
    source = random.Random(3)
    better = 0
    for _ in range(150):
        lengths = [source.randint(2, 14) for _ in range(source.randint(0, 11))]
        counts = np.bincount(lengths, minlength=21).astype(np.int64)
        plan = packing.planned(counts, 20)
        used = np.zeros(21, np.int64)
        for times, filling in plan:
            assert sum(length * n for length, n in filling) <= 20
            for length, n in filling:
                used[length] += times * n
        assert used.tolist() == counts.tolist()
        assert sum(times for times, _ in plan) == fewest(lengths, 20)
        better += len(lengths) and sum(times for times, _ in packing._best_fit(counts, 20)) > fewest(lengths, 20)
    # Best fit alone misses some of them.
    assert better


def test_known_case_that_best_fit_misses():
    counts = np.bincount([6, 5, 5, 4, 4, 4, 2] * 50, minlength=11).astype(np.int64)
    assert packing._number(packing.planned(counts, 10)) == 150


@pytest.mark.parametrize("capacity", [16, 2048])
def test_every_token_has_one_place(spark, capacity):
    file = packing.read_tokenizer()
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3])], "doc_id long, text string").withColumn("offset", F.lit("clash"))
    found = packing.packed(packing.pieces(docs, file, capacity), capacity)
    plain = Tokenizer.from_str(file.decode())
    plain.encode_special_tokens = True
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in found.orderBy("doc_id", "piece").collect():
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(own) == r["length"] <= capacity
        if r["doc_id"] != 3:
            assert r["start"] == len(ids[r["doc_id"]]) == r["piece"] * capacity
        ids[r["doc_id"]] += own
        sequences[r["sequence_id"]].append((r["offset"], own))
    want = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    want[3] = want[3] * 2
    assert [ids[i] for i in range(len(TEXTS))] == want
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(found).collect()}
    for number, parts in sequences.items():
        at = 0
        for offset, own in sorted(parts):
            assert offset == at
            at += len(own)
        assert at <= capacity
        assert joined[number] == [i for _, own in sorted(parts) for i in own]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(packing.pieces(docs, packing.read_tokenizer())).collect() == []


def test_sequences_can_be_filled_from_thousands_of_lengths():
    """Every length occurs, so the ways to fill a sequence are looked for among all of them."""
    counts = np.ones(packing.CAPACITY + 1, np.int64)
    counts[0] = 0
    ways = list(packing.completions(counts, packing.CAPACITY, 0))
    assert ways[0] == ((packing.CAPACITY, 1),)
    assert all(sum(length * n for length, n in filling) == packing.CAPACITY for filling in ways)
