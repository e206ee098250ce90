-- Expected result of check category untrimmed, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
WITH
c_cat AS (SELECT id, cat, subcat, maintance FROM erp_px_cat_g1v2)
SELECT id, cat, subcat, maintance FROM c_cat
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintance <> trim(maintance, ' ')
