-- Expected result of upsert customers from deliveries, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
copies AS (
  SELECT file_name, min(delivered_at) AS delivered_at, 'crm_cust_info' AS extract,
    TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS delivery_date
  FROM extract_lines WHERE starts_with(file_name, 'crm_cust_info/') GROUP BY file_name),
body AS (
  SELECT l.file_name, l.delivered_at, l.line_no, l.line, c.extract, c.delivery_date,
    string_split(CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END, ',') AS fs
  FROM extract_lines l JOIN copies c ON l.file_name = c.file_name AND l.delivered_at = c.delivered_at
  WHERE l.line_no <> 1 ),
parsed AS (
  SELECT delivery_date,
    CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS cst_id,
    nullif(fs[2], '') AS cst_key,
    nullif(fs[3], '') AS cst_firstname,
    nullif(fs[4], '') AS cst_lastname,
    nullif(fs[5], '') AS cst_material_status,
    nullif(fs[6], '') AS cst_gndr,
    CASE WHEN regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[7] AS DATE) END AS cst_create_date
  FROM body WHERE (CASE WHEN len(fs) <> 7 THEN 'field_count' ELSE coalesce(CASE WHEN fs[1] <> '' AND (CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END) IS NULL THEN 'bad_integer' END, CASE WHEN fs[2] <> '' AND length(fs[2]) > 50 THEN 'too_long' END, CASE WHEN fs[3] <> '' AND length(fs[3]) > 50 THEN 'too_long' END, CASE WHEN fs[4] <> '' AND length(fs[4]) > 50 THEN 'too_long' END, CASE WHEN fs[5] <> '' AND length(fs[5]) > 50 THEN 'too_long' END, CASE WHEN fs[6] <> '' AND length(fs[6]) > 50 THEN 'too_long' END, CASE WHEN fs[7] <> '' AND (CASE WHEN regexp_full_match(fs[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[7] AS DATE) END) IS NULL THEN 'bad_date' END) END) IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY delivery_date DESC, cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
    cst_material_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM parsed WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END
    AS cst_material_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS cst_gndr,
  cst_create_date, delivery_date
FROM ranked WHERE rn = 1
