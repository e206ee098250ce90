-- Expected result of check sales amounts inconsistent, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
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
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM c_sales
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
  OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST
