-- Expected result of check repeated sales lines, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
  sls_price, count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
