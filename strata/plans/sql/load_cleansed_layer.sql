-- Expected result of load cleansed layer, stated in DuckDB SQL over the raw tables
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
c_prd AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_name,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
      WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
    prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt
  FROM crm_prd_info),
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
  FROM crm_sales_details),
c_demo AS (
  SELECT CASE WHEN starts_with(upper(cid), 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2010-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN gen IS NULL OR rtrim(gen, ' ') = '' THEN 'Unknown'
      WHEN upper(rtrim(gen, ' ')) = 'F' THEN 'Female' WHEN upper(rtrim(gen, ' ')) = 'M' THEN 'Male' ELSE gen END AS gen
  FROM erp_cust_az12),
c_loc AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
      WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
      WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
      ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101),
c_cat AS (SELECT id, cat, subcat, maintance FROM erp_px_cat_g1v2)
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_read, (SELECT count(*) FROM c_cust) AS rows_written, 'loaded' AS status
UNION ALL
SELECT 'crm_prd_info' AS table_name, (SELECT count(*) FROM crm_prd_info) AS rows_read, (SELECT count(*) FROM c_prd) AS rows_written, 'loaded' AS status
UNION ALL
SELECT 'crm_sales_details' AS table_name, (SELECT count(*) FROM crm_sales_details) AS rows_read, (SELECT count(*) FROM c_sales) AS rows_written, 'loaded' AS status
UNION ALL
SELECT 'erp_cust_az12' AS table_name, (SELECT count(*) FROM erp_cust_az12) AS rows_read, (SELECT count(*) FROM c_demo) AS rows_written, 'loaded' AS status
UNION ALL
SELECT 'erp_loc_a101' AS table_name, (SELECT count(*) FROM erp_loc_a101) AS rows_read, (SELECT count(*) FROM c_loc) AS rows_written, 'loaded' AS status
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM erp_px_cat_g1v2) AS rows_read, (SELECT count(*) FROM c_cat) AS rows_written, 'loaded' AS status
