-- Expected result of check product surrogate duplicates, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
c_prd AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key, prd_name,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
      WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
    prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt
  FROM crm_prd_info),
c_cat AS (SELECT id, cat, subcat, maintance FROM erp_px_cat_g1v2),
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
    FROM c_prd p LEFT JOIN c_cat g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))) x)
SELECT product_key, count(*) AS duplicate_count FROM d_prod GROUP BY product_key HAVING count(*) > 1
