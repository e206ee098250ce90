-- Expected result of list maintenance values, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
c_cat AS (SELECT id, cat, subcat, maintance FROM erp_px_cat_g1v2)
SELECT min(maintance) AS maintance FROM c_cat GROUP BY upper(rtrim(maintance, ' '))
