"""Reference SQL (DuckDB dialect) for the fields of landed records, where no record repeats a key."""

CRAWL_LANDING_SQL = """
WITH landed AS (
  SELECT *, row_number() OVER () AS id, regexp_extract(path, '[^/]*$') AS name FROM landing_lines
  WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '(chat|viewers)_.*\\.jsonl')
    AND json_valid(line) AND json_type(line) = 'OBJECT')
SELECT CASE WHEN name LIKE 'chat%' THEN 'chat' ELSE 'viewers' END AS kind,
       replace(substr(fullkey, 3), '"', '') AS field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END AS json_type,
       count(DISTINCT l.id) AS records, min(l.path) AS first_path
FROM landed l, json_tree(l.line) t
WHERE key IS NOT NULL AND fullkey NOT LIKE '%[%'
GROUP BY ALL"""
