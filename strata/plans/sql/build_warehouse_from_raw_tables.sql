-- Expected result of build warehouse from raw tables, stated in DuckDB SQL over the raw tables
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
c_cat AS (SELECT id, cat, subcat, maintance FROM erp_px_cat_g1v2),
d_cust AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
      last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
      birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
      c.cst_lastname AS last_name, l.cntry AS country, c.cst_material_status AS marital_status,
      CASE WHEN d.matched IS NULL THEN 'Unknown'
        WHEN upper(rtrim(c.cst_gndr, ' ')) <> 'UNKNOWN' AND upper(trim(d.gen, ' ')) <> upper(trim(c.cst_gndr, ' ')) THEN c.cst_gndr
        ELSE d.gen END AS gender,
      d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM c_cust c
    LEFT JOIN (SELECT *, true AS matched FROM c_demo) d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN c_loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))) x),
d_prod AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST,
      product_cost NULLS FIRST, product_line NULLS FIRST, product_category NULLS FIRST,
      product_subcategory NULLS FIRST, product_maintance NULLS FIRST, product_start_date NULLS FIRST,
      product_end_date NULLS FIRST) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_name AS product_name,
      p.prd_cost AS product_cost, coalesce(p.prd_line, 'Unknown') AS product_line,
      coalesce(g.cat, 'Unknown') AS product_category, coalesce(g.subcat, 'Unknown') AS product_subcategory,
      coalesce(g.maintance, 'Unknown') AS product_maintance, p.prd_start_dt AS product_start_date,
      p.prd_end_dt AS product_end_date
    FROM c_prd p LEFT JOIN c_cat g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))) x),
fact AS (
  SELECT s.sls_ord_num AS order_number, lp.product_key, k.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM c_sales s
  LEFT JOIN (
    SELECT pkey, product_key FROM (
      SELECT upper(rtrim(product_number, ' ')) AS pkey, product_key,
        row_number() OVER (PARTITION BY upper(rtrim(product_number, ' '))
          ORDER BY product_start_date DESC NULLS LAST, product_id DESC NULLS LAST, product_key DESC) AS rn
      FROM d_prod) v WHERE rn = 1) lp ON upper(rtrim(s.sls_prd_key, ' ')) = lp.pkey
  LEFT JOIN d_cust k ON s.sls_cust_id = k.customer_id)
SELECT 'cleansed' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM c_cust) AS rows
UNION ALL
SELECT 'cleansed' AS layer, 'crm_prd_info' AS table_name, (SELECT count(*) FROM c_prd) AS rows
UNION ALL
SELECT 'cleansed' AS layer, 'crm_sales_details' AS table_name, (SELECT count(*) FROM c_sales) AS rows
UNION ALL
SELECT 'cleansed' AS layer, 'erp_cust_az12' AS table_name, (SELECT count(*) FROM c_demo) AS rows
UNION ALL
SELECT 'cleansed' AS layer, 'erp_loc_a101' AS table_name, (SELECT count(*) FROM c_loc) AS rows
UNION ALL
SELECT 'cleansed' AS layer, 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM c_cat) AS rows
UNION ALL
SELECT 'star', 'dim_customers', (SELECT count(*) FROM d_cust)
UNION ALL
SELECT 'star', 'dim_products', (SELECT count(*) FROM d_prod)
UNION ALL
SELECT 'star', 'fact_sales', (SELECT count(*) FROM fact)
