"""Keys and small conversions used by the Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.json_text import is_json_object

DEFAULT_SALT = "demo-salt"
DEFAULT_KEY_LENGTH = 12

# viewerCount must be one or more ASCII digits and nothing else (anchored on the whole text).
DIGITS_ONLY = r"\A[0-9]+\z"


def pseudonymize(user_id: Column, salt: str = DEFAULT_SALT, length: int = DEFAULT_KEY_LENGTH) -> Column:
    """First ``length`` hex digits of SHA-256 over ``salt + ':' + user_id``; null stays null.

    This is a pseudonym, not anonymity: with 48 bits, collisions become likely near 20M users,
    so raise ``length`` for very large user bases.
    """
    keyed = F.concat(F.lit(salt), F.lit(":"), user_id.cast("string"))
    return F.substring(F.sha2(keyed, 256), 1, length)


def epoch_to_date(ts: Column) -> Column:
    """UTC calendar date holding ``ts`` epoch seconds, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ts / 86400).cast("int"))


def raid_viewers(event_info: Column) -> Column:
    """The ``viewerCount`` of a JSON payload as an int, accepting only plain digit strings.

    Of a repeated key the last value counts. Missing keys, JSON null, invalid JSON, signs, spaces, points and values beyond 32 bits
    all give null.
    """
    raw = F.when(is_json_object(event_info), F.from_json(event_info, "viewerCount string")["viewerCount"])
    return F.when(raw.rlike(DIGITS_ONLY), raw.try_cast("int"))


def weekday_sunday_zero(d: Column) -> Column:
    return (F.dayofweek(d) - 1).cast("int")
