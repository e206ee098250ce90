-- Expected result of check customer id duplicates, stated in DuckDB SQL over the raw tables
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
  WHERE rn = 1)
SELECT cst_id, count(*) AS row_count FROM c_cust GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
