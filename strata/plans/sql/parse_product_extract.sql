-- Expected result of parse product extract, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
files AS (
  SELECT file_name, split_part(file_name, '/', 1) AS extract,
    TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS delivery_date, min(delivered_at) AS delivered_at
  FROM extract_lines GROUP BY 1, 2, 3),
chosen AS (
  SELECT f.* FROM files f
  WHERE f.delivery_date = (SELECT max(g.delivery_date) FROM files g WHERE g.extract = f.extract)),
body AS (
  SELECT l.file_name, l.delivered_at, l.line_no, l.line, c.extract, c.delivery_date,
    string_split(CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END, ',') AS fs
  FROM extract_lines l JOIN chosen c ON l.file_name = c.file_name AND l.delivered_at = c.delivered_at
  WHERE l.line_no <> 1 AND c.extract = 'crm_prd_info')
SELECT
  CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS prd_id,
  nullif(fs[2], '') AS prd_key,
  nullif(fs[3], '') AS prd_name,
  CASE WHEN regexp_full_match(fs[4], '-?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END AS prd_cost,
  nullif(fs[5], '') AS prd_line,
  CASE WHEN regexp_full_match(fs[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[6] AS DATE) END AS prd_start_dt,
  CASE WHEN regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[7] AS DATE) END AS prd_end_dt
FROM body
WHERE (CASE WHEN len(fs) <> 7 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND (CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 50 THEN 'too_long' END, CASE WHEN fs[4] <> '' AND (CASE WHEN regexp_full_match(fs[4], '-?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[5] <> '' AND length(fs[5]) > 50 THEN 'too_long' END, CASE WHEN fs[6] <> '' AND (CASE WHEN regexp_full_match(fs[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[6] AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN fs[7] <> '' AND (CASE WHEN regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[7] AS DATE) END) IS NULL THEN 'bad_date' END) END) IS NULL
