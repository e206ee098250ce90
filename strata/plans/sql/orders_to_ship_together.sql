-- Expected number of a customer's other orders that wait for shipment at the same time, by comparing all pairs.
WITH {c_sales},
orders AS (
  SELECT sls_cust_id, sls_ord_num, min(sls_order_dt) AS ordered_on, max(sls_ship_dt) AS shipped_on
  FROM c_sales WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL
  GROUP BY ALL HAVING min(sls_order_dt) <= max(sls_ship_dt))
SELECT a.sls_cust_id, a.sls_ord_num, a.ordered_on, a.shipped_on, count(b.sls_ord_num) AS waiting_together
FROM orders a LEFT JOIN orders b ON a.sls_cust_id = b.sls_cust_id AND a.sls_ord_num <> b.sls_ord_num
  AND a.ordered_on <= b.shipped_on AND b.ordered_on <= a.shipped_on
GROUP BY ALL
