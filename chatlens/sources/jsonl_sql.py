"""Reference SQL (DuckDB dialect) for heartbeats written as ordered JSON lines and read back."""

WRITE_JSONL_SQL = """
SELECT row_number() OVER (ORDER BY channel NULLS FIRST, ts NULLS FIRST, viewer_count NULLS FIRST,
                                   game NULLS FIRST, title NULLS FIRST) AS line_no,
       ts, channel, viewer_count, game, title, started_at
FROM viewer_beats"""
