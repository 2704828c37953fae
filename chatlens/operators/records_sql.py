"""Reference SQL (DuckDB dialect) for stream-record decoding, routing and per-second heartbeats
and top emotes.

Records repeated under one (shard_id, seq_no) count once; a record survives only if it is
valid base64 of valid UTF-8 text that holds a JSON object.
"""

from chatlens.operators.emotes_sql import NAMES_EXPR
from chatlens.operators.warehouse_sql import RAID_VIEWERS_EXPR, SILVER_CHAT_CTE

DECODED_RECORDS_CTE = """
once AS (SELECT DISTINCT ON (shard_id, seq_no) shard_id, seq_no, arrival_ts, data FROM stream_records),
decoded AS (
  SELECT shard_id, seq_no, arrival_ts, record FROM (
    SELECT shard_id, seq_no, arrival_ts, try(decode(from_base64(data))) AS record FROM once)
  WHERE record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT')"""

DECODE_STREAM_RECORDS_SQL = "WITH " + DECODED_RECORDS_CTE + """
SELECT shard_id, seq_no, arrival_ts, record FROM decoded"""

STREAM_ROUTE_SQL = "WITH " + DECODED_RECORDS_CTE + """,
routed AS (
  SELECT shard_id, seq_no,
         CASE WHEN list_contains(json_keys(record), 'viewer_count')
                   AND coalesce(json_extract_string(record, '$.msg_type'), '') = ''
              THEN 'viewers' ELSE 'chat' END AS kind,
         coalesce(nullif(json_extract_string(record, '$.channel'), ''), 'unknown') AS channel,
         TRY_CAST(json_extract_string(record, '$.viewer_count') AS INTEGER) AS viewer_count
  FROM decoded)
SELECT shard_id, seq_no, kind, channel FROM routed WHERE kind = 'chat' OR viewer_count IS NOT NULL"""

STREAM_LATEST_VIEWERS_SQL = "WITH " + DECODED_RECORDS_CTE + """,
beats AS (
  SELECT coalesce(nullif(json_extract_string(record, '$.channel'), ''), 'unknown') AS channel,
         coalesce(TRY_CAST(json_extract_string(record, '$.ts') AS DOUBLE), 0.0) AS ts,
         TRY_CAST(json_extract_string(record, '$.viewer_count') AS INTEGER) AS viewer_count,
         coalesce(json_extract_string(record, '$.game'), '') AS game
  FROM decoded
  WHERE list_contains(json_keys(record), 'viewer_count')
    AND coalesce(json_extract_string(record, '$.msg_type'), '') = '')
SELECT channel, CAST(floor(ts) AS BIGINT) AS window_ts,
       arg_max(viewer_count, (ts, viewer_count, game)) AS viewers,
       arg_max(game, (ts, viewer_count, game)) AS game
FROM beats WHERE viewer_count IS NOT NULL
GROUP BY 1, 2"""

STREAM_TOP_EMOTE_SQL = "WITH " + DECODED_RECORDS_CTE + """,
parsed AS (
  SELECT coalesce(nullif(json_extract_string(record, '$.channel'), ''), 'unknown') AS channel,
         coalesce(TRY_CAST(json_extract_string(record, '$.ts') AS DOUBLE), 0.0) AS ts,
         json_extract_string(record, '$.text') AS text, json_extract_string(record, '$.emotes') AS emotes,
         list_contains(json_keys(record), 'viewer_count')
           AND coalesce(json_extract_string(record, '$.msg_type'), '') = '' AS heartbeat
  FROM decoded),
chat AS (SELECT channel, ts, CAST(floor(ts) AS BIGINT) AS window_ts, text, emotes FROM parsed WHERE NOT heartbeat),
uses AS (SELECT channel, window_ts, ts, unnest(""" + NAMES_EXPR + """) AS emote FROM chat),
counts AS (SELECT channel, window_ts, emote, count(*) AS n, min(ts) AS first_ts
           FROM uses WHERE emote <> '' GROUP BY channel, window_ts, emote),
best AS (SELECT channel, window_ts, arg_min(emote, (-n, first_ts, emote)) AS top
         FROM counts GROUP BY channel, window_ts)
SELECT k.channel, k.window_ts, coalesce(b.top, '') AS top_emote
FROM (SELECT DISTINCT channel, window_ts FROM chat) k
LEFT JOIN best b ON b.channel = k.channel AND b.window_ts = k.window_ts"""

STREAM_RATE_SERIES_SQL = "WITH " + DECODED_RECORDS_CTE + """,
chat AS (
  SELECT coalesce(nullif(json_extract_string(record, '$.channel'), ''), 'unknown') AS channel,
         coalesce(TRY_CAST(json_extract_string(record, '$.ts') AS DOUBLE), 0.0) AS ts
  FROM decoded
  WHERE NOT (list_contains(json_keys(record), 'viewer_count')
             AND coalesce(json_extract_string(record, '$.msg_type'), '') = ''))
SELECT channel, CAST(floor(ts / 15) * 15 AS BIGINT) AS bucket, count(*) AS messages
FROM chat GROUP BY 1, 2"""

#: Live metrics of a chat log that is sent through a stream, each row once.
REPLAY_METRICS_SQL = """
WITH chat AS (SELECT coalesce(nullif(channel, ''), 'unknown') AS channel, ts, CAST(floor(ts) AS BIGINT) AS window_ts, text, emotes
              FROM chat_log),
uses AS (SELECT channel, window_ts, ts, unnest(""" + NAMES_EXPR + """) AS emote FROM chat),
counts AS (SELECT channel, window_ts, emote, count(*) AS n, min(ts) AS first_ts FROM uses WHERE emote <> '' GROUP BY ALL),
best AS (SELECT channel, window_ts, arg_min(emote, (-n, first_ts, emote)) AS top FROM counts GROUP BY ALL)
SELECT k.channel, k.window_ts, k.n AS count, coalesce(b.top, '') AS top_emote
FROM (SELECT channel, window_ts, count(*) AS n FROM chat GROUP BY ALL) k
LEFT JOIN best b ON b.channel = k.channel AND b.window_ts = k.window_ts"""


#: Decoded records with their kind, channel and time.
ROUTED_CTE = DECODED_RECORDS_CTE + """,
routed AS (
  SELECT * FROM (
    SELECT *, coalesce(nullif(json_extract_string(record, '$.channel'), ''), 'unknown') AS channel,
           coalesce(TRY_CAST(json_extract_string(record, '$.ts') AS DOUBLE), 0.0) AS ts,
           TRY_CAST(json_extract_string(record, '$.viewer_count') AS INTEGER) AS viewer_count,
           list_contains(json_keys(record), 'viewer_count')
             AND coalesce(json_extract_string(record, '$.msg_type'), '') = '' AS heartbeat
    FROM decoded)
  WHERE NOT heartbeat OR viewer_count IS NOT NULL)"""

LIVE_PERIODS_SQL = "WITH " + ROUTED_CTE + """,
timed AS (SELECT *, CAST(floor(ts) AS BIGINT) AS second FROM routed),
marked AS (SELECT *, coalesce(second - lag(second) OVER (PARTITION BY channel ORDER BY second) >= 1800, true) AS fresh FROM timed),
periods AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY channel ORDER BY second ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT channel, min(second) AS first_ts, max(second) AS last_ts, max(second) + 1800 AS expire_at,
       count(*) FILTER (WHERE NOT heartbeat) AS messages, count(*) FILTER (WHERE heartbeat) AS samples,
       max(viewer_count) FILTER (WHERE heartbeat) AS peak_viewers
FROM periods GROUP BY channel, period"""

RAID_ALERTS_SQL = "WITH " + ROUTED_CTE + """,
raids AS (
  SELECT *, json_extract_string(record, '$.event_info') AS event_info
  FROM routed WHERE NOT heartbeat AND json_extract_string(record, '$.msg_type') = 'raid')
SELECT r.shard_id, r.seq_no, r.channel, r.ts, """ + RAID_VIEWERS_EXPR + """ AS raid_viewers,
       (SELECT arg_max(b.viewer_count, (b.ts, b.viewer_count)) FROM routed b
        WHERE b.heartbeat AND b.channel = r.channel AND b.arrival_ts <= r.arrival_ts) AS viewers_before
FROM raids r"""

#: Finished days from the chat log, the stream's latest day from the stream.
ACTIVITY_TO_DATE_SQL = "WITH " + ROUTED_CTE + """,
streamed AS (
  SELECT TRY_CAST(json_extract_string(record, '$.ts') AS DOUBLE) AS ts, channel,
         TRY_CAST(json_extract_string(record, '$.room_id') AS BIGINT) AS room_id,
         json_extract_string(record, '$.msg_type') AS msg_type, json_extract_string(record, '$.user_id') AS user_id,
         json_extract_string(record, '$.display_name') AS display_name, json_extract_string(record, '$.text') AS text,
         json_extract_string(record, '$.emotes') AS emotes,
         TRY_CAST(json_extract_string(record, '$.is_sub') AS BOOLEAN) AS is_sub,
         TRY_CAST(json_extract_string(record, '$.is_mod') AS BOOLEAN) AS is_mod,
         TRY_CAST(json_extract_string(record, '$.bits') AS INTEGER) AS bits,
         json_extract_string(record, '$.event_info') AS event_info
  FROM routed WHERE NOT heartbeat),
""" + SILVER_CHAT_CTE + """,
""" + SILVER_CHAT_CTE.replace("silver AS", "live AS").replace("FROM chat_log", "FROM streamed") + """,
latest AS (SELECT max(CAST(floor(ts / 86400) AS INTEGER)) + DATE '1970-01-01' AS today FROM streamed),
told AS (
  SELECT 'batch' AS source, s.dt, s.room_id, s.msg_type, s.user_key FROM silver s, latest WHERE coalesce(s.dt < today, true)
  UNION ALL
  SELECT 'live', l.dt, l.room_id, l.msg_type, l.user_key FROM live l, latest WHERE l.ts IS NOT NULL AND l.dt >= today)
SELECT dt, room_id AS channel_key, source, count(*) AS messages, count(DISTINCT user_key) AS chatters
FROM told WHERE msg_type IN ('chat', 'cheer') AND room_id > 0 GROUP BY ALL"""
