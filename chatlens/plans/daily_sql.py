"""Reference SQL (DuckDB dialect) for the jobs that keep the warehouse day by day."""

from chatlens.operators.warehouse_sql import GOLD_CTES

INCREMENTAL_LOAD_SQL = "WITH " + GOLD_CTES + """,
days AS (SELECT DISTINCT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS dt
         FROM (SELECT ts FROM chat_log UNION ALL SELECT ts FROM viewer_beats)),
names AS (SELECT min(dt) AS dt FROM silver WHERE room_id > 0 GROUP BY room_id, channel)
SELECT dt,
       (SELECT count(*) FROM silver s WHERE s.dt = d.dt) AS silver_rows,
       (SELECT count(*) FROM fact_message m WHERE m.date_key = d.dt) AS messages,
       (SELECT count(*) FROM fact_event e WHERE e.date_key = d.dt) AS events,
       (SELECT count(*) FROM fact_viewer v WHERE v.date_key = d.dt) AS samples,
       (SELECT count(*) FROM dim_user u WHERE u.first_seen = d.dt) AS new_users,
       (SELECT count(*) FROM names n WHERE n.dt = d.dt) AS new_channels
FROM days d"""

#: Two counts per table: over all of the log, and over the log without the erased users.
_COUNTS = """
  SELECT 'silver_chat' AS table_name, count(*) AS n FROM silver
  UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
  UNION ALL SELECT 'dim_user', count(*) FROM dim_user
  UNION ALL SELECT 'dim_date', count(*) FROM dim_date
  UNION ALL SELECT 'fact_message', count(*) FROM fact_message
  UNION ALL SELECT 'fact_event', count(*) FROM fact_event
  UNION ALL SELECT 'chat_scored', count(*) FROM chat_log"""

ERASE_USERS_SQL = f"""
WITH before AS (WITH {GOLD_CTES} {_COUNTS}),
remaining AS (SELECT * FROM chat_log WHERE user_id IS NULL OR user_id NOT IN ('900000001', '900000002')),
after AS (WITH {GOLD_CTES.replace('chat_log', 'remaining')} {_COUNTS.replace('chat_log', 'remaining')})
SELECT table_name, before.n AS rows_before, after.n AS rows_after FROM before JOIN after USING (table_name)"""

ACTIVE_CHATTERS_SQL = "WITH " + GOLD_CTES + """,
days AS (SELECT DISTINCT date_key, channel_key, user_key FROM fact_message WHERE channel_key > 0 AND user_key IS NOT NULL),
firsts AS (SELECT channel_key, user_key, min(date_key) AS first FROM days GROUP BY ALL)
SELECT d.date_key AS dt, d.channel_key,
       count(DISTINCT o.user_key) FILTER (o.date_key = d.date_key) AS dau,
       count(DISTINCT o.user_key) FILTER (o.date_key > d.date_key - 7) AS wau,
       count(DISTINCT o.user_key) AS mau,
       (SELECT count(*) FROM firsts f WHERE f.channel_key = d.channel_key AND f.first = d.date_key) AS new_users
FROM (SELECT DISTINCT date_key, channel_key FROM days) d
JOIN days o ON o.channel_key = d.channel_key AND o.date_key <= d.date_key AND o.date_key > d.date_key - 30
GROUP BY d.date_key, d.channel_key"""
