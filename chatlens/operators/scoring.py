"""Scoring chat records: emote names, text and emote polarity, the blended score.

All steps are narrow column transforms, so scoring fuses into the scan stage, needs no
shuffle and runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions import emotes as E
from chatlens.functions import polarity as P
from chatlens.operators.lookup import lookup_arrays

_TOK, _ENT, _NAMES, _TEXT_SCORE, _EMOTE_SCORE = "_tok", "_ent", "_names", "_text_score", "_emote_score"
_BUT, _CAPS, _VALS = "_but", "_caps", "_vals"
_WFOUND, _EFOUND = "_words_found", "_emotes_found"


def with_score_parts(df: DataFrame, lex: P.Lexicons, text: str = "text", emotes: str = "emotes") -> DataFrame:
    """Adds ``_names``, ``_text_score`` and ``_emote_score`` (helper columns, dropped by callers)."""
    staged = (df
              .withColumn(_NAMES, E.emote_names(F.col(text), F.col(emotes)))
              .withColumn(_TOK, P.tokens(F.col(text))))
    specs = []
    if lex.words is None:
        specs.append((_TOK, F.lower, lex.word_table, _WFOUND))
    if lex.emotes is None:
        specs.append((_NAMES, lambda x: x, lex.emote_table, _EFOUND))
    if specs:
        staged = lookup_arrays(staged, specs)
    entries = (P.token_entries(F.col(_TOK), lex.words) if lex.words is not None
               else P.token_entries_from(F.col(_TOK), F.col(_WFOUND)))
    staged = staged.withColumn(_ENT, entries).withColumn(_BUT, P.first_but(F.col(_TOK)))
    staged = staged.withColumn(_CAPS, P.caps_differ(F.col(_ENT)))
    staged = staged.withColumn(_VALS, P.token_valences(F.col(_ENT), F.col(_CAPS), F.col(_BUT)))
    weights = P.known_emote_weights(F.col(_NAMES), lex.emotes,
                                    None if lex.emotes is not None else F.col(_EFOUND))
    return (staged
            .withColumn(_TEXT_SCORE, P.compound(F.col(text), F.col(_VALS)))
            .withColumn(_EMOTE_SCORE, P.mean_weight(weights))
            .drop(_TOK, _ENT, _BUT, _CAPS, _VALS, _WFOUND, _EFOUND))


def score_chat(chat: DataFrame, lex: P.Lexicons, text: str = "text", emotes: str = "emotes",
               out: str = "sentiment_score") -> DataFrame:
    """Every input row and column, plus the blended message score in [-1, 1].

    Null text or tag is scored as ''. Rows with equal text and tag get equal scores.
    """
    parts = with_score_parts(chat, lex, text, emotes)
    return (parts
            .withColumn(out, P.blend(F.col(_TEXT_SCORE), F.col(_EMOTE_SCORE)))
            .drop(_NAMES, _TEXT_SCORE, _EMOTE_SCORE))


def distinct_pairs(chat: DataFrame, text: str = "text", emotes: str = "emotes") -> DataFrame:
    """Distinct (text, emotes) pairs, nulls counted as values."""
    return chat.select(text, emotes).distinct()


def extract_emotes(chat: DataFrame) -> DataFrame:
    """One row per distinct (text, emotes): the emote names the tag cuts out of the text."""
    pairs = distinct_pairs(chat)
    return pairs.withColumn("names", E.emote_names(F.col("text"), F.col("emotes")))


def emote_polarity(chat: DataFrame, lex: P.Lexicons) -> DataFrame:
    """One row per distinct (text, emotes): how many names are known and their mean weight."""
    pairs = distinct_pairs(chat).withColumn(_NAMES, E.emote_names(F.col("text"), F.col("emotes")))
    if lex.emotes is None:
        pairs = lookup_arrays(pairs, [(_NAMES, lambda x: x, lex.emote_table, _EFOUND)])
    weights = P.known_emote_weights(F.col(_NAMES), lex.emotes,
                                    None if lex.emotes is not None else F.col(_EFOUND))
    return pairs.select(
        "text", "emotes",
        F.size(weights).cast("int").alias("known"),
        P.mean_weight(weights).alias("emote_score"),
    )


def blend_sentiment(chat: DataFrame, lex: P.Lexicons) -> DataFrame:
    """One row per distinct (text, emotes): emote score, the text weight and the blended score."""
    parts = with_score_parts(distinct_pairs(chat), lex)
    return parts.select(
        "text", "emotes",
        F.col(_EMOTE_SCORE).alias("emote_score"),
        F.when(F.col(_EMOTE_SCORE).isNotNull(), 0.5).otherwise(1.0).alias("text_weight"),
        P.blend(F.col(_TEXT_SCORE), F.col(_EMOTE_SCORE)).alias("sentiment_score"),
    )


def text_polarity(chat: DataFrame, lex: P.Lexicons) -> DataFrame:
    """One row per distinct text (null included): its rule-based polarity in [-1, 1]."""
    texts = chat.select("text").distinct().withColumn("emotes", F.lit(None).cast("string"))
    parts = with_score_parts(texts, lex)
    return parts.select("text", F.col(_TEXT_SCORE).alias("polarity"))


def sentiment_label(metric_items: DataFrame) -> DataFrame:
    """Per store write: its mean sentiment and the pos / neg / neu label (null stays null)."""
    return metric_items.select("write_seq", "avg_sentiment",
                               P.label(F.col("avg_sentiment")).alias("label"))
