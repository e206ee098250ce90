-- Expected result of load raw layer, stated in DuckDB SQL over the raw tables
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
  WHERE l.line_no <> 1 ),
judged AS (SELECT extract, delivery_date, file_name, line_no, CASE WHEN extract = 'crm_cust_info' THEN (CASE WHEN len(fs) <> 7 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND (CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 50 THEN 'too_long' END, CASE WHEN fs[4] <> '' AND length(fs[4]) > 50 THEN 'too_long' END, CASE WHEN fs[5] <> '' AND length(fs[5]) > 50 THEN 'too_long' END, CASE WHEN fs[6] <> '' AND length(fs[6]) > 50 THEN 'too_long' END, CASE WHEN fs[7] <> '' AND (CASE WHEN regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[7] AS DATE) END) IS NULL THEN 'bad_date' END) END) WHEN extract = 'crm_prd_info' THEN (CASE WHEN len(fs) <> 7 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND (CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 50 THEN 'too_long' END, CASE WHEN fs[4] <> '' AND (CASE WHEN regexp_full_match(fs[4], '-?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[5] <> '' AND length(fs[5]) > 50 THEN 'too_long' END, CASE WHEN fs[6] <> '' AND (CASE WHEN regexp_full_match(fs[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[6] AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN fs[7] <> '' AND (CASE WHEN regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[7] AS DATE) END) IS NULL THEN 'bad_date' END) END) WHEN extract = 'crm_sales_details' THEN (CASE WHEN len(fs) <> 9 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND length(fs[1]) > 50 THEN 'too_long' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND (CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS BIGINT) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[4] <> '' AND (CASE WHEN regexp_full_match(fs[4], '-?[0-9]+') THEN TRY_CAST(fs[4] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[5] <> '' AND (CASE WHEN regexp_full_match(fs[5], '-?[0-9]+') THEN TRY_CAST(fs[5] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[6] <> '' AND (CASE WHEN regexp_full_match(fs[6], '-?[0-9]+') THEN TRY_CAST(fs[6] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[7] <> '' AND (CASE WHEN regexp_full_match(fs[7], '-?[0-9]+') THEN TRY_CAST(fs[7] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[8] <> '' AND (CASE WHEN regexp_full_match(fs[8], '-?[0-9]+') THEN TRY_CAST(fs[8] AS INTEGER) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[9] <> '' AND (CASE WHEN regexp_full_match(fs[9], '-?[0-9]+') THEN TRY_CAST(fs[9] AS INTEGER) END) IS NULL THEN 'bad_integer' END) END) WHEN extract = 'erp_cust_az12' THEN (CASE WHEN len(fs) <> 3 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND length(fs[1]) > 50 THEN 'too_long' END, CASE WHEN fs[2] <> '' AND (CASE WHEN regexp_full_match(fs[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[2] AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 10 THEN 'too_long' END) END) WHEN extract = 'erp_loc_a101' THEN (CASE WHEN len(fs) <> 2 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND length(fs[1]) > 50 THEN 'too_long' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END) END) WHEN extract = 'erp_px_cat_g1v2' THEN (CASE WHEN len(fs) <> 4 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND length(fs[1]) > 50 THEN 'too_long' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 50 THEN 'too_long' END, CASE WHEN fs[4] <> '' AND length(fs[4]) > 50 THEN 'too_long' END) END) END AS reason FROM body),
per_extract AS (
  SELECT extract, max(delivery_date) AS delivery_date, count(DISTINCT file_name) AS files,
    count(*) AS data_lines, count(reason) AS rows_rejected
  FROM judged GROUP BY extract)
SELECT extract, delivery_date, files, data_lines, rows_rejected,
  CASE WHEN rows_rejected > 10 THEN 0 ELSE data_lines - rows_rejected END AS rows_loaded,
  CASE WHEN rows_rejected > 10 THEN 'failed' ELSE 'loaded' END AS status
FROM per_extract
