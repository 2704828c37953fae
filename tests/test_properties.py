"""Property tests: the emote cutter finds the names that a tag was made for,
scores stay in [-1, 1], and deduplication is idempotent."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.functions import emotes as E
from chatlens.operators import scoring, silver
from tests.lexicons import make_lexicons


NAMES = st.lists(st.sampled_from(["KEKW", "LUL", "é🔴", "Pog", "catJAM"]), max_size=5)
#: Groups and spans that name nothing.
NOISE = st.sampled_from(["", "25", "1:", "1:x-2", "1:3", "1:1-2-3", "1:-", "1:,"])


@st.composite
def tagged_messages(draw):
    """A message of known names, a tag that points at each of them in an order of its own, and the
    names in that order. Noise groups and padded offsets must not change what is found."""
    names = draw(NAMES)
    begins = [sum(len(n) + 1 for n in names[:i]) for i in range(len(names))]
    order = draw(st.permutations(range(len(names))))
    pad = "0" * draw(st.integers(0, 15))
    groups = [f"{i}:{pad}{begins[i]}-{begins[i] + len(names[i]) - 1}" for i in order]
    at = draw(st.integers(0, len(groups)))
    return " ".join(names), "/".join([*groups[:at], draw(NOISE), *groups[at:]]), [names[i] for i in order]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(tagged_messages(), min_size=150, max_size=150))
def test_every_tagged_name_comes_back(spark, messages):
    df = spark.createDataFrame(messages, "text string, emotes string, names array<string>")
    wrong = df.where(~F.col("names").eqNullSafe(E.emote_names(F.col("text"), F.col("emotes"))))
    assert wrong.collect() == []


words = st.sampled_from(["good", "GOOD", "bad", "very", "not", "but", "so", "worst", "!!!", "??", "x", "KEKW"])


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(words, max_size=12).map(" ".join), min_size=100, max_size=100))
def test_scores_stay_in_range(spark, sentences):
    lex = make_lexicons(spark)
    df = spark.createDataFrame([(s, "1:0-3") for s in sentences], "text string, emotes string")
    for r in scoring.score_chat(df, lex).collect():
        assert -1.0 <= r["sentiment_score"] <= 1.0


def test_dedup_is_idempotent_and_prefers_smallest_channel(spark, odd_dir):
    from chatlens.tables import read_table

    chat = read_table(spark, odd_dir, "chat_log")
    once = silver.dedup_chat(chat)
    twice = silver.dedup_chat(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    key = ["ts", "user_id", "text", "msg_type"]
    assert once.groupBy(*key).count().where("count > 1").count() == 0
    rows = spark.createDataFrame(
        [(1.0, "b", 1, "chat", "u", "x", "hi", "", False, False, 0, "{}"),
         (1.0, "a", 2, "chat", "u", "y", "hi", "", False, False, 0, "{}")],
        chat.schema)
    kept = silver.dedup_chat(rows).collect()
    assert len(kept) == 1 and kept[0]["channel"] == "a"
