-- Expected purchases with the user's latest click in the 24 hours before, once all events have arrived.
WITH
distinct_events AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
clicks AS (SELECT user_id, ts, max(event_id) AS event_id FROM distinct_events WHERE event_type = 'click' GROUP BY ALL)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchased_at, p.value,
  CASE WHEN p.ts - c.ts <= INTERVAL 24 HOUR THEN c.event_id END AS click_id,
  CASE WHEN p.ts - c.ts <= INTERVAL 24 HOUR THEN c.ts END AS clicked_at
FROM distinct_events p ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts >= c.ts
WHERE p.event_type = 'purchase'
