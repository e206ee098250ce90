-- Expected result of parse category extract, stated in DuckDB SQL over the raw tables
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
  WHERE l.line_no <> 1 AND c.extract = 'erp_px_cat_g1v2')
SELECT
  nullif(fs[1], '') AS id,
  nullif(fs[2], '') AS cat,
  nullif(fs[3], '') AS subcat,
  nullif(fs[4], '') AS maintance
FROM body
WHERE (CASE WHEN len(fs) <> 4 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND length(fs[1]) > 50 THEN 'too_long' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 50 THEN 'too_long' END, CASE WHEN fs[4] <> '' AND length(fs[4]) > 50 THEN 'too_long' END) END) IS NULL
