"""Small lexicons for tests.

The word lexicon is our own test set. The emote weights are the standard chat emote weights
of the emotes the tests use: KEKW 0.4, LUL 0.4, Pog 0.6, PogChamp 0.6, catJAM 0.5,
PauseChamp 0.1, monkaS -0.3, Sadge -0.5.
"""

from chatlens.functions import polarity as P

WORDS = [
    ("good", 2.0, "word"), ("great", 3.0, "word"), ("amazing", 3.0, "word"), ("wonderful", 3.0, "word"),
    ("bad", -2.0, "word"), ("awful", -2.0, "word"), ("terrible", -2.0, "word"), ("worst", -3.0, "word"),
    ("very", 0.293, "booster"), ("so", 0.293, "booster"), ("not", -0.74, "negator"),
]

EMOTES = [
    ("KEKW", 0.4, "1"), ("LUL", 0.4, "2"), ("Pog", 0.6, "3"), ("PogChamp", 0.6, "4"), ("catJAM", 0.5, "5"),
    ("PauseChamp", 0.1, "6"), ("monkaS", -0.3, "7"), ("Sadge", -0.5, "8"),
]


def make_lexicons(spark) -> P.Lexicons:
    words = spark.createDataFrame(WORDS, "token string, valence double, kind string")
    emotes = spark.createDataFrame(EMOTES, "name string, weight double, emote_id string")
    return P.load_lexicons(words, emotes)
