-- Expected result of check birthdates out of range, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
c_demo AS (
  SELECT CASE WHEN starts_with(upper(cid), 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2010-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN gen IS NULL OR rtrim(gen, ' ') = '' THEN 'Unknown'
      WHEN upper(rtrim(gen, ' ')) = 'F' THEN 'Female' WHEN upper(rtrim(gen, ' ')) = 'M' THEN 'Male' ELSE gen END AS gen
  FROM erp_cust_az12)
SELECT DISTINCT bdate FROM c_demo WHERE bdate < DATE '1924-01-01' OR bdate > localtimestamp
