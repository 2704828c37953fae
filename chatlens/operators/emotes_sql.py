"""Reference SQL (DuckDB dialect) for cutting emote names out of message text.

The tag rules are the ones documented in :mod:`chatlens.functions.emotes`: groups split on
'/', groups without ':' skipped, spans after the first ':' split on ',', a span kept only if it
is two integers around one '-', offsets are zero-based code points with the end inclusive and
clipped to the text.
"""

# Offsets longer than twelve digits are treated as past any text, as in the Spark operator.
_OFFSET = """CASE WHEN length({d}) > 12 THEN 1000000000000 ELSE CAST({d} AS BIGINT) END"""

_DIGITS_START = "replace(replace(trim(split_part(p, '-', 1)), '+', ''), ' ', '')"
_DIGITS_END = "replace(replace(trim(split_part(p, '-', 2)), '+', ''), ' ', '')"

NAMES_EXPR = """flatten(list_transform(
    list_filter(string_split(coalesce(emotes, ''), '/'), lambda g: contains(g, ':')),
    lambda g: list_transform(
      list_filter(string_split(substr(g, instr(g, ':') + 1), ','),
                  lambda p: regexp_full_match(p, '\\s*\\+?[0-9]+\\s*-\\s*\\+?[0-9]+\\s*')),
      lambda p: substring(coalesce(text, ''),
                     least(""" + _OFFSET.format(d=_DIGITS_START) + """, length(coalesce(text, ''))) + 1,
                     greatest(least(""" + _OFFSET.format(d=_DIGITS_END) + """ + 1, length(coalesce(text, '')))
                              - least(""" + _OFFSET.format(d=_DIGITS_START) + """, length(coalesce(text, ''))), 0)))))"""

EXTRACT_EMOTES_SQL = "SELECT DISTINCT text, emotes, " + NAMES_EXPR + " AS names FROM chat_log"

TOP_EMOTES_SQL = """
WITH uses AS (
  SELECT channel, unnest(""" + NAMES_EXPR + """) AS emote FROM chat_log),
counts AS (SELECT channel, emote, count(*) AS uses FROM uses WHERE emote <> '' GROUP BY channel, emote),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY uses DESC, emote ASC) AS rank FROM counts)
SELECT channel, CAST(rank AS INTEGER) AS rank, emote, uses FROM ranked WHERE rank <= 10"""

EMOTE_POLARITY_SQL = """
WITH lex AS (SELECT map_from_entries(list((name, weight))) AS m FROM emote_lexicon),
pairs AS (SELECT DISTINCT text, emotes FROM chat_log),
named AS (SELECT text, emotes, """ + NAMES_EXPR + """ AS names FROM pairs),
weighed AS (
  SELECT text, emotes,
         list_filter(list_transform(names, lambda n: m[n]), lambda w: w IS NOT NULL) AS ws
  FROM named, lex)
SELECT text, emotes, CAST(len(ws) AS INTEGER) AS known,
       CASE WHEN len(ws) > 0 THEN list_reduce(ws, lambda a, b: a + b) / len(ws) END AS emote_score
FROM weighed"""
