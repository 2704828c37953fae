"""Operators that judge or encode one text at a time, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import textwrap
from collections import Counter

import pytest
import tiktoken

from chatlens.llm import bpe, decontaminate, language, licenses, pii, quality, suffix_tree_lm

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PROSE = "the river runs down to the old mill and the miller's wheel turns all day long while birds sing "
#: Made-up texts: null, empty, blank, repeated, very long, with signs of many kinds.
ODD = [None, "", " \t\n", "a", "a", "'s 'LL we've  it's\n\n x", "é中文 ١٢٣ 　 \U0001F600!!", "ab" * 3000,
       PROSE * 40, "x\n" * 500, "one two three one two three\nrow\nrow\n", "Kontakt: # $ % & | < >"]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts with ids, one of them null, and columns named like some that operators add."""
    rows = [(i if i else None, t, "kept") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_bpe_equals_tiktoken_and_decodes_to_the_text(odd):
    ranks = bpe.read_ranks()
    other = tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=bpe.vocabulary(ranks).ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(odd, ranks), ranks).collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
        assert all(row.decoded[a:b] == other.decode_single_token_bytes(i)
                   for i, a, b in zip(row.ids, row.starts, [*row.starts[1:], len(row.decoded)]))


def test_quality_counts_equal_plain_python(spark, odd):
    model = quality.weights(odd, odd.where("doc_id = 8"))
    for row in quality.judge(odd, model).collect():
        text, q = row.text or "", row.quality
        w = [x for x in re.split("[ \t\n\x0b\f\r]+", text) if x]
        windows = list(zip(w, w[1:], w[2:]))
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert q.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_quality_prefers_what_resembles_trusted_text(spark):
    rows = [(i, PROSE[i:] * 5 if i < 30 else " ".join(f"zq{k}###" for k in range(60 + i))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = dict(quality.judge(docs, quality.weights(docs, docs.where("doc_id < 15"))).select("doc_id", "quality.ratio").collect())
    assert min(scores[i] for i in range(30)) > max(scores[i] for i in range(30, 60))


@pytest.mark.parametrize("size", [100, 1000])
def test_good_documents_are_kept_whatever_the_size_of_the_corpus(spark, size):
    draw = random.Random(size)
    text = lambda kind: " ".join(f"{kind}{draw.randrange(3000)}" for _ in range(200))
    docs = spark.createDataFrame([(i, text("good" if i % 2 else "bad")) for i in range(size)], "doc_id long, text string")
    model = quality.weights(docs, docs.where("doc_id % 2 = 1 and doc_id % 5 > 0"))
    kept = {r.doc_id for r in quality.accepted(docs, model).collect()}
    assert kept >= set(range(1, size, 2))
    assert size < 1000 or kept == set(range(1, size, 2))


def test_personal_data_in_fixed_forms(odd):
    text = ("a.b@c-d.example.org x@y 1.2.3.4 300.1.1.1 1.2.3.4.5 card 4111 1111 1111 1111 or 4111111111111112 "
            "+1 (555) 010-9999 +12 @@a@b.c 000001.2.3.4")  # made up for the test
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.known(text)]
    assert found == [("email", "a.b@c-d.example.org"), ("email", "a@b.c"), ("ip", "1.2.3.4"), ("ip", "1.2.3.4"),
                     ("ip", "000001.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    none = odd.sparkSession.createDataFrame([], "context string")
    assert all(row.spans == [] for row in pii.personal_data(odd, none).collect())


def test_contexts_find_identifiers_without_a_form(spark):
    known = [f"word account={hashlib.md5(str(i).encode()).hexdigest()} end" for i in range(9)]  # made up
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*known, "my account=K8812345 here", "page: 1234567", None])],
                                 "doc_id long, text string")
    contexts = pii.learned_contexts(docs)
    assert [r.context for r in contexts.collect()] == ["account="]
    texts = [r.text for r in pii.redacted(docs, contexts).orderBy("doc_id").collect()]
    assert texts[9:] == ["my account=<identifier> here", "page: 1234567", None]


def test_rare_contexts_are_learned_beside_masses_of_other_values(spark, monkeypatch):
    secrets = [f"{name}={hashlib.md5(f'{name}{i}'.encode()).hexdigest()}" for name in ("account", "secret") for i in range(9)]  # made up
    log = [" ".join(f"id={i}" for i in range(first, first + 20_000)) for first in range(100_000, 500_000, 20_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*secrets, "account=K8812345 secret=9911x22 id=123456", *log])],
                                 "doc_id long, text string")
    contexts = pii.learned_contexts(docs)
    assert {r.context for r in contexts.collect()} == {"account=", "secret="}
    for size in (pii.CONTEXTS, 1):  # looked up at once, and one by one
        monkeypatch.setattr(pii, "CONTEXTS", size)
        texts = {r.doc_id: r.text for r in pii.redacted(docs, contexts).where("doc_id <= 18").collect()}
        assert texts[18] == "account=<identifier> secret=<identifier> id=123456"


def test_benchmark_passages_with_replaced_words(spark):
    item = "seven grey horses crossed the frozen lake before dawn while nobody in the village was awake to see them"
    changed = item.replace("frozen", "icy").replace("nobody", "someone")
    docs = spark.createDataFrame([(1, f"{PROSE} {item.upper()} {PROSE}"), (2, f"{PROSE}{changed}"), (3, PROSE * 9),
                                  (4, None), (5, "seven grey horses crossed the road")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r.item_id for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert found == {1: 7, 2: 7, 3: None, 4: None, 5: None}
    assert {r.doc_id for r in decontaminate.decontaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.decontaminated(docs, benchmark.limit(0)).count() == 5


def test_many_blocks_of_items_give_the_same_rows(spark, monkeypatch):
    """Also for documents with the same id, and for items of a few words."""
    phrases = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(12)] + ["two words", "lonely"]
    benchmark = spark.createDataFrame(list(enumerate(phrases)), "item_id long, text string")
    texts = [f"before {phrases[3]} after {phrases[9]}", f"{phrases[9]} end", "has Two words.", "two other words", "lonely", None, "", "two words"]
    docs = spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = lambda: sorted(map(str, decontaminate.overlaps(docs, benchmark).collect()))
    whole = rows()
    assert sorted(r["item_id"] for r in decontaminate.overlaps(docs, benchmark).where("contaminated").collect()) == [3, 9, 12, 12]
    assert len(whole) == len(texts)
    monkeypatch.setattr(decontaminate, "ITEMS", 2)
    assert rows() == whole


@pytest.mark.parametrize("size", [*range(5, 14), 30])
def test_benchmark_passages_with_any_words_replaced(size):
    item = [f"w{i}" for i in range(size)]
    index = decontaminate.Index([(7, " ".join(item))])
    stretch = min(size, decontaminate.STRETCH)
    allowed = stretch - math.ceil(decontaminate.SIMILARITY * stretch)

    def passages(replaced):
        return [" ".join(["before", *["other" if i in at else w for i, w in enumerate(item[first:first + stretch])], "after"])
                for first in {0, (size - stretch) // 2, size - stretch}
                for at in itertools.combinations(range(stretch), replaced)]

    for replaced in range(allowed + 1):
        assert set(index.match(passages(replaced))) == {(7, stretch - replaced, size)}
    assert set(index.match(passages(allowed + 1))) == {None}


def test_languages_are_told_apart(spark):
    words = {"a": "ka ri to mu ne so hi".split(), "b": "schlo brag wurf dent klamm zust".split()}
    text = lambda lang, i: " ".join(words[lang][(i * k * k + k) % len(words[lang])] for k in range(1, 60))
    rows = [(i, text("ab"[i % 2], i), "ab"[i % 2]) for i in range(60)] + [(60, None, "a"), (61, "123 !", "b"), (62, "ka ri", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.identified(docs, model).collect()}
    assert all(got[i].lang_pred == "ab"[i % 2] and 0 <= got[i].score <= 1 for i in range(40, 60))
    assert got[60].lang_pred == got[61].lang_pred == "und" and got[62].lang_pred == "a"


def test_license_phrases_and_wording(spark, odd):
    grant = licenses.TEMPLATES["mit-grant"].replace("free of charge", "free")
    docs = spark.createDataFrame([(1, "The MIT License, an apache\nlicense"), (2, f"x\n{grant}\ny"), (3, "permission free")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.licenses(docs).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 4, "apache,mit")
    assert (got[2].n_base, got[2].labels) == (0, "mit-grant") and got[3].labels == ""
    assert {r.n_base for r in licenses.licenses(odd).collect()} == {0}


def test_license_wording_over_several_lines(spark):
    wrapped = lambda text, width: textwrap.fill(text, width, initial_indent=" * ", subsequent_indent=" * ")
    rows = [(f"{label} {width}", f"{PROSE * 9}\n{wrapped(text, width)}\n{PROSE * 9}")
            for label, text in licenses.TEMPLATES.items() for width in (24, 40, 75)]
    got = {r.doc_id: r.labels.split(",") for r in licenses.licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert len(got) == len(rows) and all(name.split()[0] in labels for name, labels in got.items())


def test_licenses_that_share_words_are_told_apart(spark):
    text = (licenses.TEMPLATES["mit-grant"] + " to deal in the Software without restriction, including the rights to use, copy, modify, merge, "
            "publish, distribute and/or sell copies, provided that this notice is kept. There is no warranty of fitness for a "
            "particular purpose or in connection with the Software.")
    for width in (40, 75, 1000):
        docs = spark.createDataFrame([(1, textwrap.fill(text, width))], "doc_id long, text string")
        assert licenses.licenses(docs).first().labels == "mit-grant"


def test_language_model_scores(spark, odd):
    train = odd.where("doc_id % 2 = 0")
    rows = suffix_tree_lm.scored(odd, train).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(x for r in train.collect() for x in tokens(r.text))
    total = sum(counts.values())
    want = sorted((len(t), sum(x in counts for x in t), round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in t), 6))
                  for t in (tokens(x) for x in ODD))
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == want
    tree = suffix_tree_lm.learned_tree(train)
    chances = (10.0 ** tree.logs.reshape(-1, suffix_tree_lm.SYMBOLS)[:, :suffix_tree_lm.PAD]).sum(axis=1)
    assert tree.contexts > 10 and abs(chances - 1).max() < 1e-3
    assert tree.score([PROSE * 9])[0] > tree.score([PROSE[::-1] * 9])[0]


def test_rare_characters_are_told_apart():
    """More characters than symbols, some of them never seen: different texts have different symbols."""
    common = {c: 20_000 - c for c in range(0x4E00, 0x4E00 - 9000, -1)}
    alphabet = suffix_tree_lm.Alphabet(common)
    every = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and not 65 <= c <= 90]
    spelled = {alphabet.codes(chr(c)).tobytes() for c in every[::7]}
    assert len(spelled) == len(every[::7])
    whole = {s[:-1] for s in spelled}
    assert not any(s[:i] in whole for s in whole for i in range(1, len(s)))
    assert alphabet.codes("Ab").tobytes() == alphabet.codes("a").tobytes()[:-1] + alphabet.codes("b").tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_overlaps_with_known_spans_match_brute_force(seed):
    draw = random.Random(seed)
    spans = [(0, a, a + draw.randint(1, 9)) for a in draw.choices(range(60), k=draw.randint(0, 8))]
    taken = pii.overlapping(spans)
    for a in range(70):
        for b in range(a + 1, 72):
            assert taken(a, b) == any(x < b and a < y for _, x, y in spans)
