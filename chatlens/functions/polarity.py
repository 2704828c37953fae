"""Message sentiment: rule-based text polarity, emote polarity, the blend and its label.

Text polarity follows the published rule-based method for social-media text of Hutto and
Gilbert (ICWSM 2014), driven by a word lexicon given as a table of
``(token, valence, kind)`` rows, where kind is ``word``, ``booster``, ``dampener`` or
``negator``. Every step is an array expression evaluated per row in the JVM, so scoring needs
no shuffle and works the same on a stream.

The lexicons are normally small, fixed parameter tables. Below a size bound they become map
literals carried in the plan; beyond it they stay tables and are looked up with a join (see
:mod:`chatlens.operators.lookup`), so a large lexicon is never shipped whole into every task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the rule-based method.
CAPS_BOOST = 0.733          # an all-caps lexicon word in mixed-case text
DEGREE_DECAY = (1.0, 0.95, 0.9)  # booster or dampener 1, 2 or 3 tokens earlier
BUT_BEFORE, BUT_AFTER = 0.5, 1.5  # weights around the first "but"
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
NORMALIZE_ALPHA = 15.0

POS_BOUND, NEG_BOUND = 0.05, -0.05


@dataclass(frozen=True)
class Lexicons:
    """Lexicons for scoring; build with :func:`load_lexicons`.

    Both lexicons are either map literals or lookup tables.
    """

    words: Column | None = None          # map<string, struct<valence: double, kind: string>>
    emotes: Column | None = None         # map<string, double>
    word_table: DataFrame | None = None  # _key = lower(token), _val = struct<kind, valence>
    emote_table: DataFrame | None = None  # _key = name, _val = weight


def _word_entries(word_lexicon: DataFrame) -> DataFrame:
    """One entry per lower-cased token (the smallest (kind, valence) if a token repeats)."""
    return (word_lexicon.where(F.col("token").isNotNull())
            .groupBy(F.lower("token").alias("token"))
            .agg(F.min(F.struct("kind", "valence")).alias("e")))


def _emote_entries(emote_lexicon: DataFrame) -> DataFrame:
    return (emote_lexicon.where(F.col("name").isNotNull() & F.col("weight").isNotNull())
            .groupBy("name").agg(F.min("weight").alias("weight")))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(value)
    if v != v or v in (float("inf"), float("-inf")):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{v!r}D"


def word_map(word_lexicon: DataFrame) -> Column:
    """Map literal ``lower(token) -> (kind, valence)``, built as one SQL expression."""
    rows = sorted(_word_entries(word_lexicon).collect(), key=lambda r: r["token"])
    if not rows:
        return F.create_map().cast("map<string,struct<kind:string,valence:double>>")
    keys = ", ".join(_sql_string(r["token"]) for r in rows)
    values = ", ".join(
        "named_struct('kind', {}, 'valence', {})".format(
            _sql_string(r["e"]["kind"]) if r["e"]["kind"] is not None else "CAST(NULL AS STRING)",
            _sql_double(r["e"]["valence"]))
        for r in rows)
    return F.expr(f"map_from_arrays(array({keys}), array({values}))")


def emote_map(emote_lexicon: DataFrame) -> Column:
    """Map literal ``name -> weight`` (names are case-sensitive), built as one SQL expression."""
    rows = sorted(_emote_entries(emote_lexicon).collect(), key=lambda r: r["name"])
    if not rows:
        return F.create_map().cast("map<string,double>")
    keys = ", ".join(_sql_string(r["name"]) for r in rows)
    values = ", ".join(_sql_double(r["weight"]) for r in rows)
    return F.expr(f"map_from_arrays(array({keys}), array({values}))")


def load_lexicons(word_lexicon: DataFrame, emote_lexicon: DataFrame, as_tables: bool = False) -> Lexicons:
    """Lexicons as map literals, which suit up to some thousand entries, or ``as_tables``, which
    are joined and may have any size. Both hold the same entries and give the same scores."""
    if not as_tables:
        return Lexicons(words=word_map(word_lexicon), emotes=emote_map(emote_lexicon))
    return Lexicons(
        word_table=_word_entries(word_lexicon).select(F.col("token").alias("_key"), F.struct(
            F.col("e.kind").alias("kind"), F.col("e.valence").alias("valence")).alias("_val")),
        emote_table=_emote_entries(emote_lexicon).select(
            F.col("name").alias("_key"), F.col("weight").alias("_val")))


def tokens(text: Column) -> Column:
    """Whitespace tokens with surrounding punctuation trimmed; empty tokens dropped.

    The trim is one regex pass over the message rather than one per token.
    """
    body = F.trim(F.coalesce(text, F.lit("")))
    trimmed = F.regexp_replace(body, r"(^|\s)\p{Punct}+|\p{Punct}+(?=\s|$)", "$1")
    return F.filter(F.split(trimmed, r"\s+"), lambda t: t != "")


def _is_upper(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def token_entries(toks: Column, words: Column) -> Column:
    """Each token with its lexicon kind and valence (null when not in the lexicon) and whether
    it is written in capitals."""
    def entry(t: Column) -> Column:
        e = F.try_element_at(words, F.lower(t))
        return F.struct(e["kind"].alias("kind"), e["valence"].alias("valence"), _is_upper(t).alias("caps"))
    return F.transform(toks, entry)


def token_entries_from(toks: Column, found: Column) -> Column:
    """Like :func:`token_entries`, from ``found``: the lexicon entries looked up for each
    token, position by position (null where a token is not in the lexicon)."""
    def entry(t: Column, i: Column) -> Column:
        e = F.get(found, i)
        return F.struct(e["kind"].alias("kind"), e["valence"].alias("valence"), _is_upper(t).alias("caps"))
    return F.transform(toks, entry)


def caps_differ(entries: Column) -> Column:
    """True when some but not all tokens are in capitals."""
    n_caps = F.size(F.filter(entries, lambda x: x["caps"]))
    return (n_caps > 0) & (n_caps < F.size(entries))


def first_but(toks: Column) -> Column:
    """1-based position of the first token 'but' (any case), 0 if none."""
    return F.array_position(F.transform(toks, F.lower), F.lit("but"))


def token_valences(entries: Column, cap_diff: Column, but_at: Column) -> Column:
    """Per-token valence after capitals, degree words, negation and contrast.

    ``entries``, ``cap_diff`` and ``but_at`` should be columns, so the per-token look-back reads
    them rather than recomputing whole-message expressions for every token.
    """
    def kind_at(i: Column) -> Column:
        return F.get(entries, i)["kind"]

    def val_at(i: Column) -> Column:
        return F.get(entries, i)["valence"]

    def valence(x: Column, i: Column) -> Column:
        is_word = x["kind"] == "word"
        base = F.when(is_word, x["valence"]).otherwise(F.lit(0.0))
        sign = F.signum(base)
        base = base + F.when(cap_diff & x["caps"], sign * CAPS_BOOST).otherwise(0.0)
        for k, decay in enumerate(DEGREE_DECAY, start=1):
            j = i - k
            degree = F.when(kind_at(j).isin("booster", "dampener"), val_at(j) * decay).otherwise(0.0)
            base = base + sign * degree
        for k in (1, 2, 3):
            j = i - k
            base = base * F.when(kind_at(j) == "negator", val_at(j)).otherwise(1.0)
        weight = (F.when(but_at == 0, 1.0)
                  .when(i + 1 < but_at, BUT_BEFORE)
                  .when(i + 1 > but_at, BUT_AFTER)
                  .otherwise(1.0))
        return F.when(is_word, base * weight).otherwise(0.0)

    return F.transform(entries, valence)


def compound(text: Column, valences: Column) -> Column:
    """Sum of token valences with punctuation emphasis, normalised to [-1, 1], 4 places."""
    body = F.coalesce(text, F.lit(""))
    total = F.aggregate(valences, F.lit(0.0), lambda acc, v: acc + v)
    n_excl = F.char_length(body) - F.char_length(F.translate(body, "!", ""))
    n_quest = F.char_length(body) - F.char_length(F.translate(body, "?", ""))
    amp = (F.least(n_excl, F.lit(EXCLAIM_MAX)) * EXCLAIM_STEP
           + F.when(n_quest > 3, QUESTION_MANY)
           .when(n_quest > 1, n_quest * QUESTION_STEP)
           .otherwise(0.0))
    total = total + F.signum(total) * amp
    value = total / F.sqrt(total * total + NORMALIZE_ALPHA)
    return F.round(F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)), 4)


def known_emote_weights(names: Column, emotes: Column | None, found: Column | None = None) -> Column:
    """Weights of the names found in the emote lexicon, in name order, repeats kept.

    With a map literal ``emotes`` the names are looked up directly; otherwise ``found`` holds
    the weights looked up per position by a join (null for unknown names).
    """
    weights = F.transform(names, lambda n: F.try_element_at(emotes, n)) if emotes is not None else found
    return F.filter(F.coalesce(weights, F.array().cast("array<double>")), lambda w: w.isNotNull())


def mean_weight(weights: Column) -> Column:
    """Mean of the known weights, folded left to right; null when there are none."""
    total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
    return F.when(F.size(weights) > 0, total / F.size(weights))


def emote_polarity(names: Column, emotes: Column) -> Column:
    """Mean weight of the known emotes, folded left to right; null when none is known."""
    return mean_weight(known_emote_weights(names, emotes))


def blend(text_score: Column, emote_score: Column) -> Column:
    """Half text and half emotes when any known emote is present, else the text score."""
    return F.when(emote_score.isNotNull(), F.lit(0.5) * text_score + F.lit(0.5) * emote_score
                  ).otherwise(text_score)


def label(score: Column) -> Column:
    """``pos`` above 0.05, ``neg`` below -0.05, else ``neu``; null stays null."""
    return (F.when(score > POS_BOUND, "pos")
            .when(score < NEG_BOUND, "neg")
            .when(score.isNotNull(), "neu"))
