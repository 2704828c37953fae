"""Reference SQL (DuckDB dialect) for the audience analysis and for the numbers in the reports."""

from chatlens.operators import warehouse_sql
from chatlens.operators.warehouse_sql import GOLD_CTES, SILVER_CHAT_CTE

BROADCAST_REPORT_SQL = "WITH " + SILVER_CHAT_CTE + """,
spans AS (
  SELECT channel, started_at, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
         avg(viewer_count) AS avg_viewers, max(viewer_count) AS peak_viewers
  FROM viewer_beats WHERE viewer_count IS NOT NULL AND channel IS NOT NULL AND started_at <> ''
  GROUP BY channel, started_at)
SELECT s.*, count(*) FILTER (WHERE c.msg_type IN ('chat', 'cheer')) AS messages,
       count(DISTINCT c.user_key) FILTER (WHERE c.msg_type IN ('chat', 'cheer')) AS chatters,
       count(*) FILTER (WHERE c.msg_type IN ('sub', 'resub', 'subgift', 'submysterygift')) AS subscriptions
FROM spans s LEFT JOIN silver c ON c.channel = s.channel AND c.ts BETWEEN s.first_ts AND s.last_ts
GROUP BY ALL"""

RAID_IMPACT_SQL = "WITH " + GOLD_CTES + """,
raids AS (
  SELECT ts, channel_key, raid_viewers, CAST(round(ts * 1000) AS BIGINT) AS at, row_number() OVER () AS id
  FROM fact_event WHERE event_type = 'raid' AND channel_key > 0),
said AS (SELECT channel_key, user_key, CAST(round(ts * 1000) AS BIGINT) AS ms FROM fact_message),
known AS (SELECT *, min(ms) OVER (PARTITION BY channel_key, user_key) AS first_ms FROM said)
SELECT r.ts, r.channel_key, r.raid_viewers,
       count(*) FILTER (WHERE k.ms >= r.at - 600000 AND k.ms < r.at) AS messages_before,
       count(*) FILTER (WHERE k.ms >= r.at AND k.ms < r.at + 600000) AS messages_after,
       count(DISTINCT k.user_key) FILTER (WHERE k.ms < r.at + 600000 AND k.first_ms >= r.at) AS new_chatters
FROM raids r LEFT JOIN known k ON k.channel_key = r.channel_key
GROUP BY r.id, r.ts, r.channel_key, r.raid_viewers"""

AUDIENCE_OVERLAP_SQL = "WITH " + GOLD_CTES + """,
chatters AS (SELECT DISTINCT channel_key, user_key FROM fact_message WHERE channel_key > 0 AND user_key IS NOT NULL),
sizes AS (SELECT channel_key, count(*) AS n FROM chatters GROUP BY channel_key),
common AS (
  SELECT a.channel_key AS channel_a, b.channel_key AS channel_b, count(*) AS shared
  FROM chatters a JOIN chatters b ON a.user_key = b.user_key AND a.channel_key < b.channel_key
  GROUP BY a.channel_key, b.channel_key)
SELECT channel_a, channel_b, a.n AS chatters_a, b.n AS chatters_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM common JOIN sizes a ON a.channel_key = channel_a JOIN sizes b ON b.channel_key = channel_b"""

CHANNEL_NAME_HISTORY_SQL = "WITH " + SILVER_CHAT_CTE + """,
named AS (
  SELECT room_id, dt, channel FROM silver WHERE room_id > 0 AND channel IS NOT NULL
  GROUP BY room_id, dt, channel
  QUALIFY row_number() OVER (PARTITION BY room_id, dt ORDER BY count(*) DESC, channel) = 1),
changed AS (
  SELECT *, lag(channel) OVER (PARTITION BY room_id ORDER BY dt) IS DISTINCT FROM channel AS is_new FROM named),
periods AS (
  SELECT room_id, channel, dt, lead(dt) OVER (PARTITION BY room_id ORDER BY dt) - 1 AS valid_to
  FROM changed WHERE is_new)
SELECT room_id AS channel_key, channel AS channel_name, dt AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods"""

CATEGORY_REPORT_SQL = "WITH " + GOLD_CTES + """,
samples AS (
  SELECT channel_name, ts, game_name FROM fact_viewer
  QUALIFY row_number() OVER (PARTITION BY channel_name, ts ORDER BY viewer_count DESC, game_name DESC NULLS LAST) = 1),
said AS (
  SELECT c.user_key, s.game_name FROM silver c ASOF JOIN samples s ON c.channel = s.channel_name AND c.ts >= s.ts
  WHERE c.msg_type IN ('chat', 'cheer')),
drawn AS (SELECT game_name, count(*) AS messages, count(DISTINCT user_key) AS chatters FROM said GROUP BY game_name)
SELECT v.game_name, count(*) AS samples, count(DISTINCT channel_name) AS channels, avg(viewer_count) AS avg_viewers,
       max(viewer_count) AS peak_viewers, coalesce(any_value(d.messages), 0) AS messages,
       coalesce(any_value(d.chatters), 0) AS chatters
FROM fact_viewer v LEFT JOIN drawn d USING (game_name) WHERE v.game_name <> '' GROUP BY v.game_name"""

BUSIEST_MOMENTS_SQL = "WITH " + GOLD_CTES + """,
said AS (
  SELECT date_key AS dt, channel_key, user_key, CAST(round(ts * 1000) AS BIGINT) AS start_ms
  FROM fact_message WHERE channel_key > 0),
moments AS (
  SELECT *, count(*) OVER later AS messages, count(DISTINCT user_key) OVER later AS chatters,
         count(*) OVER (PARTITION BY channel_key, dt) AS day_messages
  FROM said WINDOW later AS (PARTITION BY channel_key ORDER BY start_ms RANGE BETWEEN CURRENT ROW AND 299999 FOLLOWING))
SELECT DISTINCT ON (dt, channel_key) dt, channel_key, start_ms, messages, chatters, day_messages
FROM moments ORDER BY dt, channel_key, messages DESC, start_ms"""

# Every number of the six dashboard reports but the mean scores, one per row.
REPORT_VALUES_SQL = "WITH " + GOLD_CTES + f""",
named AS (SELECT m.*, d.channel_name AS channel FROM fact_message m JOIN dim_channel d USING (channel_key)),
busy AS (
  SELECT channel, count(*) AS messages, count(DISTINCT user_key) AS dau, count(*) FILTER (WHERE is_sub) AS subs
  FROM named GROUP BY channel),
totals AS ({warehouse_sql.REPORT_KPIS_SQL}),
revenue AS ({warehouse_sql.REPORT_REVENUE_SQL}),
raids AS ({warehouse_sql.REPORT_RAIDS_SQL}),
peaks AS ({warehouse_sql.REPORT_PEAK_VIEWERS_SQL}),
""" + """
told AS (
  SELECT 'kpis' AS report, NULL AS channel, NULL AS dt, 0 AS item, unnest([
    {'m': 'messages', 'v': messages}, {'m': 'unique_users', 'v': unique_users}, {'m': 'channels', 'v': channels},
    {'m': 'days', 'v': days}, {'m': 'raids', 'v': raids}, {'m': 'cheer_bits', 'v': cheer_bits}]) AS x FROM totals
  UNION ALL
  SELECT 'by_channel', channel, NULL, 0, unnest([
    {'m': 'messages', 'v': CAST(messages AS DOUBLE)}, {'m': 'dau', 'v': dau},
    {'m': 'sub_pct', 'v': ((2000 * subs + messages) // (2 * messages)) / 10}]) FROM busy
  UNION ALL
  SELECT 'daily', channel, CAST(date_key AS VARCHAR), 0, {'m': 'messages', 'v': count(*)} FROM named GROUP BY channel, date_key
  UNION ALL
  SELECT 'revenue', channel, NULL, 0, unnest([
    {'m': 'subs', 'v': subs}, {'m': 'resubs', 'v': resubs}, {'m': 'gifted', 'v': gifted}]) FROM revenue
  UNION ALL
  SELECT 'raids', channel, NULL, row_number() OVER (PARTITION BY channel ORDER BY incoming_viewers DESC NULLS FIRST),
         {'m': 'incoming_viewers', 'v': incoming_viewers} FROM raids
  UNION ALL
  SELECT 'peak_viewers', channel, NULL, 0, {'m': 'peak_viewers', 'v': peak_viewers} FROM peaks)
SELECT report, channel, dt, CAST(item AS INTEGER) AS item, x.m AS measure, CAST(x.v AS DOUBLE) AS value FROM told"""
