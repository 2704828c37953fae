"""Alignment of two tokenizers against a plain walk over both token streams."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import alignment

TEXTS = [None, "", " ", "a", "A plain sentence, with some words.", "  two  spaces \n\t and　more\x1c ", "abab" * 300, "x" * 700,
         "Grüße aus Málaga: don't 'round 123,456.78!", "日本語のテキスト と emoji 🎉🎉", "stands ▁ alone", "<|endoftext|> <s> <0x41>",
         "é ﬁ", "one two three " * 200, "A plain sentence, with some words."]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizers()


def walked(encoder, text):
    """The groups of a text as pairs of id lists, by walking over both streams side by side."""
    if not text:
        return []
    a = encoder.byte_level.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = encoder.pieces.encode(text)
    spelled = [b"".join(map(table.__getitem__, ids)) for table, ids in ((encoder.a_bytes, a), (encoder.b_bytes, b))]
    if spelled != [(" " + text).encode()] * 2:
        return []
    groups, here, i, j, at_a, at_b = [], ([], []), 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            here[0].append(a[i])
            at_a += len(encoder.a_bytes[a[i]])
            i += 1
        else:
            here[1].append(b[j])
            at_b += len(encoder.b_bytes[b[j]])
            j += 1
        if at_a == at_b:
            groups.append(here)
            here = ([], [])
    return groups


def expected(encoder, texts):
    groups = [walked(encoder, t) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(top.get(a, 0), n)
    rows = []
    for g, found in zip(groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                     sum(n for p, n in found.items() if counts[p] == top[p[0]]), sum(n * counts[p] for p, n in found.items()),
                     hashlib.sha256(text.encode()).hexdigest() if g else ""))
    return rows


@pytest.mark.parametrize("part, width, common", [(1 << 16, 1 << 15, 1 << 20), (100, 37, 5)])
def test_equals_a_plain_walk(spark, tokenizers, monkeypatch, part, width, common):
    """Also with texts in many parts, tokens across ranges, and hardly any pair looked up in the tasks."""
    monkeypatch.setattr(alignment, "PART", part)
    monkeypatch.setattr(alignment, "RANGE", width)
    monkeypatch.setattr(alignment, "COMMON", common)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("row", F.lit("clash"))
    found = alignment.aligned(docs, tokenizers)
    rows = alignment.compared(found, alignment.pair_counts(found)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == expected(alignment.encoder(tokenizers), TEXTS)


def test_pairs_of_ids_stand_for_the_same_bytes(spark, tokenizers):
    docs = spark.createDataFrame([(1, "the cat"), (2, "the dog"), (3, "the")], "doc_id long, text string")
    best = alignment.pair_counts(alignment.aligned(docs, tokenizers)).orderBy(F.desc("docs")).first()
    encoder = alignment.encoder(tokenizers)
    assert (best["docs"], best["best"]) == (3, True)
    assert encoder.a_bytes[best["a_id"]] == encoder.b_bytes[best["b_id"]] == b" the"


def test_any_ranges_compose_to_the_whole(spark):
    """Random streams over the same bytes; fragments of every width, composed in different orders."""
    random = np.random.default_rng(5)
    a, b = (np.diff(np.sort(random.choice(np.arange(1, 400), 150, replace=False)), prepend=0, append=400) for _ in range(2))
    streams = [np.arange(len(a)), a, np.arange(len(b)) + 1000, b]
    whole = next(alignment.fragments(*streams, 400))
    for width in (1, 7, 64, 400):
        parts = [[x.tolist() for x in f] for f in alignment.fragments(*streams, width)]
        half = len(parts) // 2
        kind = "array<struct<a_tokens:array<int>,b_tokens:array<int>>>"
        table = spark.createDataFrame([(parts[:half], parts[half:])], f"l {kind}, r {kind}")
        join = alignment.composed
        for form in (join(F.concat("l", "r")), join(F.array(join(F.col("l")), join(F.col("r"))))):
            assert list(table.select(form.alias("f")).first()["f"]) == [x.tolist() for x in whole]


def test_empty_table(spark, tokenizers):
    found = alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), tokenizers)
    assert alignment.compared(found, alignment.pair_counts(found)).collect() == []


def test_workers_get_few_documents_at_a_time(spark, tokenizers, monkeypatch):
    """Tokens of many documents take as much memory as their texts, so every step over them gets few rows at a time."""
    def limited(step):
        def checked(batches, **options):
            def few():
                for batch in batches:
                    assert batch.num_rows <= 2
                    yield batch
            return step(few(), **options)
        return checked

    monkeypatch.setattr(alignment, "BATCH", 2)
    for name in ("_pairs", "_scored"):
        monkeypatch.setattr(alignment, name, limited(getattr(alignment, name)))
    docs = spark.createDataFrame([(i, "some words") for i in range(9)], "doc_id long, text string").coalesce(1)
    found = alignment.staged(alignment.aligned(docs, tokenizers), "aligned", alignment.BATCH).coalesce(1)
    assert alignment.compared(found, alignment.pair_counts(found)).count() == 9
