"""Scoring: emote cutting, text and emote polarity, the blend and its label."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatlens.functions import emotes as E
from chatlens.functions import polarity as P
from chatlens.operators import scoring
from tests.lexicons import make_lexicons


def names_of(spark, text, tag):
    df = spark.createDataFrame([(text, tag)], "text string, emotes string")
    return df.select(E.emote_names(F.col("text"), F.col("emotes")).alias("n")).first()["n"]


def score_of(spark, text, tag=""):
    lex = make_lexicons(spark)
    df = spark.createDataFrame([(text, tag)], "text string, emotes string")
    return scoring.score_chat(df, lex).first()["sentiment_score"]


def label_of(spark, value):
    df = spark.createDataFrame([(value,)], "v double")
    return df.select(P.label(F.col("v")).alias("l")).first()["l"]


@pytest.mark.parametrize("tag", ["25", "25:3", "25:a-b", "25:0-1-2", "", None, "/", ":"])
def test_malformed_tags_give_no_names(spark, tag):
    assert names_of(spark, "KEKW", tag) == []


@pytest.mark.parametrize("tag,expected", [
    ("25:0-3", ["KEKW"]), ("25:0-99", ["KEKW"]), ("25:9-12", [""]), ("25:3-1", [""]),
    ("bad/25:x-1,0-3", ["KEKW"]),
])
def test_spans(spark, tag, expected):
    assert names_of(spark, "KEKW", tag) == expected


def test_repeats_and_groups_keep_tag_order(spark):
    assert names_of(spark, "LUL LUL Sadge", "3:0-2,4-6/2:8-12") == ["LUL", "LUL", "Sadge"]


def test_offsets_count_code_points(spark):
    assert names_of(spark, "🔴 PogChamp great", "4:2-9") == ["PogChamp"]


def test_null_text_reads_as_empty(spark):
    assert names_of(spark, None, "1:0-3") == [""]


def test_labels_follow_words_and_emotes(spark):
    cases = {("what a great match", ""): "pos", ("awful lag again", ""): "neg", ("the map is blue", ""): "neu",
             ("catJAM", "7:0-5"): "pos", ("Sadge", "2:0-4"): "neg", (None, None): "neu"}
    df = spark.createDataFrame([(*k, v) for k, v in cases.items()], "text string, emotes string, expected string")
    scored = scoring.score_chat(df, make_lexicons(spark))
    for row in scored.collect():
        assert label_of(spark, row["sentiment_score"]) == row["expected"], row


def test_blend_folds_left_to_right(spark):
    # LUL, LUL, Sadge: (0.4 + 0.4 - 0.5) / 3 halved is just above 0.05, so it is positive.
    s = score_of(spark, "LUL LUL Sadge", "3:0-2,4-6/2:8-12")
    assert s == 0.05000000000000001
    assert label_of(spark, s) == "pos"


def test_exact_bound_is_neutral(spark):
    s = score_of(spark, "PauseChamp", "6:0-9")
    assert s == 0.05
    assert label_of(spark, s) == "neu"


def test_unknown_emote_leaves_text_score_alone(spark):
    assert score_of(spark, "Kappa terrible", "5:0-4") == score_of(spark, "Kappa terrible", "")
    assert score_of(spark, "Kappa terrible", "5:0-4") < 0


def test_rules_move_scores_the_right_way(spark):
    base = score_of(spark, "good run")
    assert score_of(spark, "very good run") > base          # booster
    assert score_of(spark, "GOOD run") > base               # capitals in mixed case
    assert score_of(spark, "good run!!") > base             # exclamation
    assert score_of(spark, "not good run") < 0              # negation
    assert score_of(spark, "bad start but great finish") > 0  # contrast weights the second half
    assert score_of(spark, "Sadge not good", "2:0-4") < 0


def test_emote_polarity_counts_known_names(spark):
    lex = make_lexicons(spark)
    df = spark.createDataFrame([("LUL LUL Sadge", "3:0-2,4-6/2:8-12"), ("Kappa x", "1:0-4"), (None, None)],
                               "text string, emotes string")
    rows = {(r["text"], r["emotes"]): r for r in scoring.emote_polarity(df, lex).collect()}
    assert rows[("LUL LUL Sadge", "3:0-2,4-6/2:8-12")]["known"] == 3
    assert rows[("Kappa x", "1:0-4")]["emote_score"] is None
    assert rows[(None, None)]["known"] == 0


def test_labels_are_strict(spark):
    assert label_of(spark, 0.05) == "neu"
    assert label_of(spark, -0.05) == "neu"
    assert label_of(spark, 0.0500001) == "pos"
    assert label_of(spark, -0.0500001) == "neg"
    assert label_of(spark, None) is None


def test_scoring_plan_has_no_python(spark):
    lex = make_lexicons(spark)
    df = spark.createDataFrame([("good", "")], "text string, emotes string")
    plan = scoring.score_chat(df, lex)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_text_polarity_is_per_distinct_text(spark):
    lex = make_lexicons(spark)
    df = spark.createDataFrame([("good", "1:0-3"), ("good", ""), (None, None), ("worst", "")],
                               "text string, emotes string")
    rows = {r["text"]: r["polarity"] for r in scoring.text_polarity(df, lex).collect()}
    assert set(rows) == {"good", None, "worst"}
    assert rows["good"] > 0 > rows["worst"] and rows[None] == 0.0


def test_join_lookup_gives_the_same_scores(spark, odd_dir):
    from chatlens.tables import read_table

    words = read_table(spark, odd_dir, "word_lexicon")
    emotes = read_table(spark, odd_dir, "emote_lexicon")
    small = P.load_lexicons(words, emotes)
    large = P.load_lexicons(words, emotes, as_tables=True)
    assert small.words is not None and large.words is None and large.emote_table is not None
    chat = read_table(spark, odd_dir, "chat_log").select("text", "emotes")
    a = scoring.score_chat(chat, small)
    b = scoring.score_chat(chat, large)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ea = scoring.emote_polarity(chat, small)
    eb = scoring.emote_polarity(chat, large)
    assert ea.exceptAll(eb).count() == 0 and eb.exceptAll(ea).count() == 0


def test_lexicon_literals_escape_quotes(spark):
    words = spark.createDataFrame([("can't", 2.0, "word"), ("a\\b", -2.0, "word"), ("GOOD", 1.0, "word")],
                                  "token string, valence double, kind string")
    emotes = spark.createDataFrame([("it's", 0.5, "1")], "name string, weight double, emote_id string")
    lex = P.load_lexicons(words, emotes)
    df = spark.createDataFrame([("can't", ""), ("a\\b", ""), ("good", ""), ("it's", "1:0-3")],
                               "text string, emotes string")
    got = {r["text"]: r["sentiment_score"] for r in scoring.score_chat(df, lex).collect()}
    assert got["can't"] > 0 > got["a\\b"] and got["good"] > 0 and got["it's"] > 0
