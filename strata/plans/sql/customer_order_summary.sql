-- Expected result of customer order summary, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
c_cust AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_material_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS cst_gndr,
    cst_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
      cst_material_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1),
c_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 AND sls_order_dt <> 0 AND regexp_full_match(CAST(sls_order_dt AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 AND sls_ship_dt <> 0 AND regexp_full_match(CAST(sls_ship_dt AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 AND sls_due_dt <> 0 AND regexp_full_match(CAST(sls_due_dt AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
      THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS INTEGER) ELSE sls_price END AS sls_price
  FROM crm_sales_details)
SELECT c.cst_id, count(DISTINCT s.sls_ord_num) AS orders, count(s.sls_cust_id) AS order_lines,
  CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS sales_total,
  min(s.sls_order_dt) AS first_order_date, max(s.sls_order_dt) AS last_order_date
FROM c_cust c LEFT JOIN c_sales s ON s.sls_cust_id = c.cst_id
GROUP BY c.cst_id
