-- Expected visits: a user's events, at most 30 minutes apart, once all have arrived.
WITH
distinct_events AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM distinct_events),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
  count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
