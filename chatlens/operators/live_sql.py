"""Reference SQL (DuckDB dialect) for the live store merges and dashboard views.

Each constant states what one operator returns over the ``metric_items`` write log, with
``now`` the newest second in the log and, for views, the selection 'all'.
"""

# Merged chat rows (ratio rounded half-up with integer arithmetic) and merged heartbeat rows.
STORE_CTES = """
chat_once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel, window_ts, batch_id ORDER BY write_seq DESC) AS rn
    FROM metric_items WHERE NOT starts_with(channel, '#viewers#'))
  WHERE rn = 1),
chat_sums AS (
  SELECT channel, window_ts, CAST(sum(coalesce(count, 0)) AS BIGINT) AS cnt,
         CAST(round(sum(coalesce(CAST(sent_sum AS DECIMAL(38, 12)), 0)), 6) AS DECIMAL(38, 6)) AS s6,
         arg_max_null(top_emote, write_seq) AS te, arg_max_null(expire_at, write_seq) AS ea,
         max(write_seq) AS last_write
  FROM chat_once GROUP BY channel, window_ts),
chat_store AS (
  SELECT channel, window_ts, cnt AS count, CAST(s6 AS DOUBLE) AS sent_sum,
         CASE WHEN cnt = 0 THEN NULL ELSE
           sign(CAST(s6 * 1000000 AS BIGINT))
           * ((2 * abs(CAST(s6 * 1000000 AS BIGINT)) * 1000 + cnt * 1000000) // (2 * cnt * 1000000)) / 1000.0
         END AS avg_sentiment,
         coalesce(te, '') AS top_emote, ea AS expire_at, last_write
  FROM chat_sums),
viewer_store AS (
  SELECT channel, window_ts, arg_max_null(name, write_seq) AS name, arg_max_null(viewers, write_seq) AS viewers,
         coalesce(arg_max_null(game, write_seq), '') AS game, arg_max_null(expire_at, write_seq) AS expire_at,
         max(write_seq) AS last_write
  FROM metric_items WHERE starts_with(channel, '#viewers#') GROUP BY channel, window_ts),
p AS (SELECT max(window_ts) AS now FROM metric_items)"""

VIEW_CTES = STORE_CTES + """,
items AS (
  SELECT channel, window_ts, coalesce(count, 0) AS count, coalesce(avg_sentiment, 0.0) AS avg_sentiment,
         coalesce(top_emote, '') AS top_emote
  FROM chat_store, p WHERE window_ts BETWEEN p.now - 300 AND p.now),
recent AS (SELECT items.* FROM items, p WHERE window_ts >= p.now - 15),
latest AS (
  SELECT name AS channel, arg_max_null(viewers, (window_ts, last_write)) AS viewers,
         arg_max_null(game, (window_ts, last_write)) AS game, max(window_ts) AS window_ts
  FROM viewer_store, p WHERE window_ts BETWEEN p.now - 300 AND p.now GROUP BY name),
buckets AS (
  SELECT DISTINCT CAST(floor(window_ts / 15) * 15 AS BIGINT) AS bucket FROM items
  EXCEPT SELECT max(CAST(floor(window_ts / 15) * 15 AS BIGINT)) FROM items)"""

UPSERT_CHAT_METRICS_SQL = "WITH " + STORE_CTES + """
SELECT channel, window_ts, count, sent_sum, avg_sentiment, top_emote, expire_at FROM chat_store"""

UPSERT_VIEWERS_SQL = "WITH " + STORE_CTES + """
SELECT channel, window_ts, name, viewers, game, expire_at FROM viewer_store"""

EXPIRE_METRICS_SQL = "WITH " + STORE_CTES + """
SELECT 'chat' AS kind, channel, window_ts, window_ts + 1800 AS expire_at FROM chat_store, p
WHERE window_ts + 1800 > p.now
UNION ALL
SELECT 'viewers', channel, window_ts, window_ts + 1800 FROM viewer_store, p WHERE window_ts + 1800 > p.now"""

STREAM_BATCH_SUMMARY_SQL = """
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel, window_ts, batch_id ORDER BY write_seq DESC) AS rn
    FROM metric_items) WHERE rn = 1)
SELECT batch_id,
       CAST(coalesce(sum(CASE WHEN NOT starts_with(channel, '#viewers#') THEN coalesce(count, 0) ELSE 0 END), 0)
            AS BIGINT) AS n,
       coalesce(list_sort(list_distinct(list(channel) FILTER (WHERE NOT starts_with(channel, '#viewers#')))),
                []::VARCHAR[]) AS channels,
       coalesce(list_sort(list_distinct(list(substr(channel, 10)) FILTER (WHERE starts_with(channel, '#viewers#')))),
                []::VARCHAR[]) AS viewer_channels
FROM once GROUP BY batch_id"""

SENTIMENT_LABEL_SQL = """
SELECT write_seq, avg_sentiment,
       CASE WHEN avg_sentiment > 0.05 THEN 'pos' WHEN avg_sentiment < -0.05 THEN 'neg'
            WHEN avg_sentiment IS NOT NULL THEN 'neu' END AS label
FROM metric_items"""

LIVE_ITEMS_SQL = "WITH " + VIEW_CTES + "\nSELECT * FROM items ORDER BY window_ts, channel"

LIVE_LATEST_VIEWERS_SQL = "WITH " + VIEW_CTES + "\nSELECT channel, viewers, game, window_ts FROM latest"

LIVE_CHANNEL_ACTIVITY_SQL = "WITH " + VIEW_CTES + """
SELECT channel, CAST(sum(CASE WHEN window_ts >= p.now - 15 THEN count ELSE 0 END) AS BIGINT) AS recent
FROM items, p GROUP BY channel
UNION ALL
SELECT NULL, CAST(coalesce(sum(count), 0) AS BIGINT) FROM recent"""

LIVE_HEADLINE_SQL = "WITH " + VIEW_CTES + """
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS messages,
       CAST(((2 * coalesce(sum(count), 0) * 10 + 15) // 30) AS DOUBLE) / 10 AS rate,
       CASE WHEN coalesce(sum(count), 0) = 0 THEN 0.0
            ELSE round(sum(avg_sentiment * count) / sum(count), 2) END AS sentiment
FROM recent"""

LIVE_MOOD_SQL = "WITH " + VIEW_CTES + """,
m AS (SELECT CASE WHEN coalesce(sum(count), 0) = 0 THEN 0.0
                  ELSE sum(avg_sentiment * count) / sum(count) END AS m FROM recent)
SELECT CASE WHEN m > 0.05 THEN 'pos' WHEN m < -0.05 THEN 'neg' ELSE 'neu' END AS mood,
       50 + 50 * least(greatest(m, -1.0), 1.0) AS gauge
FROM m"""

LIVE_CURRENT_VIEWERS_SQL = "WITH " + VIEW_CTES + """
SELECT CAST(coalesce(sum(viewers), 0) AS BIGINT) AS viewers, CAST(NULL AS VARCHAR) AS game FROM latest"""

LIVE_TOP_EMOTES_SQL = "WITH " + VIEW_CTES + """,
w AS (SELECT top_emote AS emote, CAST(sum(count) AS BIGINT) AS weight FROM items WHERE top_emote <> ''
      GROUP BY top_emote),
r AS (SELECT *, row_number() OVER (ORDER BY weight DESC, emote ASC) AS rank FROM w)
SELECT CAST(rank AS INTEGER) AS rank, emote, weight,
       CAST((2 * weight * 100 + (SELECT max(weight) FROM w)) // (2 * (SELECT max(weight) FROM w)) AS INTEGER) AS pct
FROM r WHERE rank <= 7"""

LIVE_CURRENT_EMOTE_SQL = "WITH " + VIEW_CTES + """,
newest AS (SELECT top_emote AS emote FROM recent WHERE top_emote <> ''
           ORDER BY window_ts DESC, top_emote ASC LIMIT 1),
leader AS (SELECT top_emote AS emote FROM items WHERE top_emote <> '' GROUP BY top_emote
           ORDER BY sum(count) DESC, top_emote ASC LIMIT 1)
SELECT coalesce((SELECT emote FROM newest), (SELECT emote FROM leader), '-') AS emote"""

LIVE_RATE_SERIES_SQL = "WITH " + VIEW_CTES + """,
sums AS (SELECT CAST(floor(window_ts / 15) * 15 AS BIGINT) AS bucket, channel, sum(count) AS m
         FROM items GROUP BY 1, 2)
SELECT b.bucket, c.channel, CAST(coalesce(s.m, 0) AS BIGINT) AS messages
FROM buckets b CROSS JOIN (SELECT DISTINCT channel FROM items) c
LEFT JOIN sums s ON s.bucket = b.bucket AND s.channel IS NOT DISTINCT FROM c.channel"""

LIVE_SENTIMENT_SERIES_SQL = "WITH " + VIEW_CTES + """,
sums AS (SELECT CAST(floor(window_ts / 15) * 15 AS BIGINT) AS bucket, sum(avg_sentiment * count) AS w,
                sum(count) AS n
         FROM items GROUP BY 1)
SELECT b.bucket, CASE WHEN coalesce(s.n, 0) = 0 THEN 0.0 ELSE round(s.w / s.n, 3) END AS sentiment
FROM buckets b LEFT JOIN sums s ON s.bucket = b.bucket"""

LIVE_VIEWER_RANKING_SQL = "WITH " + VIEW_CTES + """
SELECT channel, viewers, game,
       CASE WHEN coalesce((SELECT max(viewers) FROM latest), 0) = 0 THEN 0
            ELSE CAST((2 * viewers * 100 + (SELECT max(viewers) FROM latest))
                      // (2 * (SELECT max(viewers) FROM latest)) AS INTEGER) END AS pct
FROM latest ORDER BY viewers DESC, channel"""

LIVE_STALENESS_SQL = "WITH " + VIEW_CTES + """
SELECT max(window_ts) AS latest, max(window_ts) IS NULL OR (SELECT now FROM p) - max(window_ts) > 30 AS is_stale
FROM items"""

LIVE_DASHBOARD_FEED_SQL = "WITH " + VIEW_CTES + """
SELECT 'chat' AS kind, channel, window_ts, count, avg_sentiment, top_emote,
       CAST(NULL AS INTEGER) AS viewers, CAST(NULL AS VARCHAR) AS game FROM items
UNION ALL
SELECT 'viewers', channel, window_ts, NULL, NULL, NULL, viewers, game FROM latest"""

LIVE_CHANNEL_VIEW_SQL = "WITH " + VIEW_CTES + """,
sel AS (SELECT channel FROM items GROUP BY channel ORDER BY count(*) DESC, channel ASC LIMIT 1)
SELECT * FROM items
WHERE NOT EXISTS (SELECT 1 FROM items i JOIN sel ON i.channel = sel.channel)
   OR channel = (SELECT channel FROM sel)"""

# The view of records without a channel, at that channel's own newest second.
LIVE_CHANNEL_VIEW_FOR_SQL = "WITH " + STORE_CTES + """,
q AS (SELECT coalesce(max(window_ts) FILTER (WHERE channel = 'unknown'), max(window_ts)) AS now FROM chat_store),
near AS (
  SELECT channel, window_ts, count, coalesce(avg_sentiment, 0.0) AS avg_sentiment, top_emote
  FROM chat_store, q WHERE window_ts BETWEEN q.now - 300 AND q.now)
SELECT * FROM near
WHERE channel = 'unknown' OR NOT EXISTS (SELECT 1 FROM near WHERE channel = 'unknown')"""
