-- Expected result of check product cost invalid, stated in DuckDB SQL over the raw tables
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
  FROM crm_prd_info)
SELECT prd_cost FROM c_prd WHERE prd_cost < 0 OR prd_cost IS NULL
