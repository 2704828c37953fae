"""Reference SQL (DuckDB dialect) for the event payload of landed chat lines as JSON text."""

SERIALIZE_EVENT_INFO_SQL = """
SELECT path, line_no,
       CASE WHEN json_type(line, '$.event_info') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(line, '$.event_info') AS VARCHAR)
            ELSE json_extract_string(line, '$.event_info') END AS event_info
FROM landing_lines
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'chat_.*\\.jsonl')
  AND json_valid(line) AND json_type(line) = 'OBJECT'"""
