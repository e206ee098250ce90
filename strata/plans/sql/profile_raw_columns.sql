-- Expected result of profile raw columns, stated in DuckDB SQL over the raw tables
-- (each registered as a view under its table name). Tests compare the Spark plan with it.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(*) - count(cst_id) AS nulls, count(DISTINCT cst_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(*) - count(cst_key) AS nulls, count(DISTINCT cst_key) AS distinct_values, count(*) FILTER (WHERE rtrim(cst_key, ' ') = '') AS blank_values, CAST(min(length(cst_key)) AS INTEGER) AS min_length, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(*) - count(cst_firstname) AS nulls, count(DISTINCT cst_firstname) AS distinct_values, count(*) FILTER (WHERE rtrim(cst_firstname, ' ') = '') AS blank_values, CAST(min(length(cst_firstname)) AS INTEGER) AS min_length, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(*) - count(cst_lastname) AS nulls, count(DISTINCT cst_lastname) AS distinct_values, count(*) FILTER (WHERE rtrim(cst_lastname, ' ') = '') AS blank_values, CAST(min(length(cst_lastname)) AS INTEGER) AS min_length, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, count(*) AS rows, count(*) - count(cst_material_status) AS nulls, count(DISTINCT cst_material_status) AS distinct_values, count(*) FILTER (WHERE rtrim(cst_material_status, ' ') = '') AS blank_values, CAST(min(length(cst_material_status)) AS INTEGER) AS min_length, CAST(max(length(cst_material_status)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(*) - count(cst_gndr) AS nulls, count(DISTINCT cst_gndr) AS distinct_values, count(*) FILTER (WHERE rtrim(cst_gndr, ' ') = '') AS blank_values, CAST(min(length(cst_gndr)) AS INTEGER) AS min_length, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(*) - count(cst_create_date) AS nulls, count(DISTINCT cst_create_date) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(*) - count(prd_id) AS nulls, count(DISTINCT prd_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(*) - count(prd_key) AS nulls, count(DISTINCT prd_key) AS distinct_values, count(*) FILTER (WHERE rtrim(prd_key, ' ') = '') AS blank_values, CAST(min(length(prd_key)) AS INTEGER) AS min_length, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_name' AS column_name, count(*) AS rows, count(*) - count(prd_name) AS nulls, count(DISTINCT prd_name) AS distinct_values, count(*) FILTER (WHERE rtrim(prd_name, ' ') = '') AS blank_values, CAST(min(length(prd_name)) AS INTEGER) AS min_length, CAST(max(length(prd_name)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(*) - count(prd_cost) AS nulls, count(DISTINCT prd_cost) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(*) - count(prd_line) AS nulls, count(DISTINCT prd_line) AS distinct_values, count(*) FILTER (WHERE rtrim(prd_line, ' ') = '') AS blank_values, CAST(min(length(prd_line)) AS INTEGER) AS min_length, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(*) - count(prd_start_dt) AS nulls, count(DISTINCT prd_start_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(*) - count(prd_end_dt) AS nulls, count(DISTINCT prd_end_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(*) - count(sls_ord_num) AS nulls, count(DISTINCT sls_ord_num) AS distinct_values, count(*) FILTER (WHERE rtrim(sls_ord_num, ' ') = '') AS blank_values, CAST(min(length(sls_ord_num)) AS INTEGER) AS min_length, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(*) - count(sls_prd_key) AS nulls, count(DISTINCT sls_prd_key) AS distinct_values, count(*) FILTER (WHERE rtrim(sls_prd_key, ' ') = '') AS blank_values, CAST(min(length(sls_prd_key)) AS INTEGER) AS min_length, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(*) - count(sls_cust_id) AS nulls, count(DISTINCT sls_cust_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(*) - count(sls_order_dt) AS nulls, count(DISTINCT sls_order_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(*) - count(sls_ship_dt) AS nulls, count(DISTINCT sls_ship_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(*) - count(sls_due_dt) AS nulls, count(DISTINCT sls_due_dt) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(*) - count(sls_sales) AS nulls, count(DISTINCT sls_sales) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(*) - count(sls_quantity) AS nulls, count(DISTINCT sls_quantity) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(*) - count(sls_price) AS nulls, count(DISTINCT sls_price) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls, count(DISTINCT cid) AS distinct_values, count(*) FILTER (WHERE rtrim(cid, ' ') = '') AS blank_values, CAST(min(length(cid)) AS INTEGER) AS min_length, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows, count(*) - count(bdate) AS nulls, count(DISTINCT bdate) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows, count(*) - count(gen) AS nulls, count(DISTINCT gen) AS distinct_values, count(*) FILTER (WHERE rtrim(gen, ' ') = '') AS blank_values, CAST(min(length(gen)) AS INTEGER) AS min_length, CAST(max(length(gen)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls, count(DISTINCT cid) AS distinct_values, count(*) FILTER (WHERE rtrim(cid, ' ') = '') AS blank_values, CAST(min(length(cid)) AS INTEGER) AS min_length, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows, count(*) - count(cntry) AS nulls, count(DISTINCT cntry) AS distinct_values, count(*) FILTER (WHERE rtrim(cntry, ' ') = '') AS blank_values, CAST(min(length(cntry)) AS INTEGER) AS min_length, CAST(max(length(cntry)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls, count(DISTINCT id) AS distinct_values, count(*) FILTER (WHERE rtrim(id, ' ') = '') AS blank_values, CAST(min(length(id)) AS INTEGER) AS min_length, CAST(max(length(id)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows, count(*) - count(cat) AS nulls, count(DISTINCT cat) AS distinct_values, count(*) FILTER (WHERE rtrim(cat, ' ') = '') AS blank_values, CAST(min(length(cat)) AS INTEGER) AS min_length, CAST(max(length(cat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows, count(*) - count(subcat) AS nulls, count(DISTINCT subcat) AS distinct_values, count(*) FILTER (WHERE rtrim(subcat, ' ') = '') AS blank_values, CAST(min(length(subcat)) AS INTEGER) AS min_length, CAST(max(length(subcat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintance' AS column_name, count(*) AS rows, count(*) - count(maintance) AS nulls, count(DISTINCT maintance) AS distinct_values, count(*) FILTER (WHERE rtrim(maintance, ' ') = '') AS blank_values, CAST(min(length(maintance)) AS INTEGER) AS min_length, CAST(max(length(maintance)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
