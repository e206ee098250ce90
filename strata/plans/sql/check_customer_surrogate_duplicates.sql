-- Expected result of check customer surrogate duplicates, stated in DuckDB SQL over the raw tables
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
    LEFT JOIN c_loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))) x)
SELECT customer_key, count(*) AS duplicate_count FROM d_cust GROUP BY customer_key HAVING count(*) > 1
