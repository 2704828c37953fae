"""Reference SQL (DuckDB dialect) for the heartbeat demo operators over landed lines.

Heartbeats are the JSON-object lines of files named ``viewers_*.jsonl`` other than
``viewers_demo.jsonl``; the channel list is every non-null channel, sorted by name.
"""

HEARTBEATS_CTE = """
beats AS (
  SELECT TRY_CAST(json_extract_string(line, '$.ts') AS DOUBLE) AS ts,
         json_extract_string(line, '$.channel') AS channel,
         TRY_CAST(json_extract_string(line, '$.viewer_count') AS INTEGER) AS viewer_count,
         json_extract_string(line, '$.game') AS game,
         json_extract_string(line, '$.title') AS title,
         json_extract_string(line, '$.started_at') AS started_at
  FROM landing_lines
  WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'viewers_.*\\.jsonl')
    AND regexp_extract(path, '[^/]*$') <> 'viewers_demo.jsonl'
    AND json_valid(line) AND json_type(line) = 'OBJECT'),
seq AS (
  SELECT channel, row_number() OVER (
           PARTITION BY channel
           ORDER BY coalesce(ts, 0.0), viewer_count DESC NULLS LAST, game ASC NULLS FIRST) - 1 AS pos,
         ts, viewer_count, game, title, started_at,
         dense_rank() OVER (ORDER BY channel) - 1 AS list_idx
  FROM beats WHERE channel IS NOT NULL)"""

SEQUENCE_HEARTBEATS_SQL = "WITH " + HEARTBEATS_CTE + """
SELECT channel, CAST(pos AS BIGINT) AS pos, ts, viewer_count, game FROM seq"""

INTERLEAVE_HEARTBEATS_SQL = "WITH " + HEARTBEATS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY pos, list_idx) - 1 AS BIGINT) AS i, channel, CAST(pos AS BIGINT) AS pos,
       round(1781200000 + 12 * (row_number() OVER (ORDER BY pos, list_idx) - 1), 3) AS new_ts
FROM seq"""

HEARTBEAT_PROFILE_SQL = "WITH " + HEARTBEATS_CTE + """
SELECT channel, count(*) AS n, min(viewer_count) AS min_viewers, max(viewer_count) AS max_viewers
FROM seq GROUP BY channel"""

VIEWER_DEMO_BUILD_SQL = "WITH " + HEARTBEATS_CTE + """,
mixed AS (SELECT *, row_number() OVER (ORDER BY pos, list_idx) - 1 AS i FROM seq)
SELECT CAST(i AS BIGINT) AS seq, round(1781200000 + 12 * i, 3) AS ts, channel, viewer_count, game, title, started_at
FROM mixed"""
