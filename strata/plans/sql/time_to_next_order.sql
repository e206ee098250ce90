-- Expected share of customers still waiting for their next order, by days since the last.
WITH {c_sales},
dates AS (SELECT DISTINCT sls_cust_id, sls_order_dt FROM c_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
waits AS (
  SELECT lead(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS next_order,
    coalesce(next_order, (SELECT max(sls_order_dt) FROM dates)) - sls_order_dt AS days
  FROM dates),
lengths AS (SELECT days, count(*) AS reordered FROM waits WHERE next_order IS NOT NULL GROUP BY days),
risks AS (
  SELECT l.days, count(*) AS at_risk, any_value(l.reordered) AS reordered
  FROM lengths l JOIN waits w ON w.days >= l.days GROUP BY l.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, reordered,
  product(1 - reordered / at_risk) OVER (ORDER BY days) AS still_waiting
FROM risks
