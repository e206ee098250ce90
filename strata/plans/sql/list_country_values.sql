-- Expected result of list country values, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
c_loc AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
      WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
      WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
      ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101)
SELECT min(cntry) AS cntry FROM c_loc GROUP BY upper(rtrim(cntry, ' ')) ORDER BY cntry ASC NULLS FIRST
