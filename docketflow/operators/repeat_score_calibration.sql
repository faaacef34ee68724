-- Chance of a purchase within 30 days per confidence score, never falling as the score rises:
-- the greatest, over all starts up to the score, of the least mean from there to an end at or after it.
WITH seen AS (
  SELECT DISTINCT client_id, event_timestamp, confidence_score FROM case_events
  WHERE confidence_score > 0 AND isfinite(confidence_score) AND event_timestamp <= TIMESTAMPTZ '2025-08-01 00:00:00+00'
), scores AS (
  SELECT confidence_score AS s, count(*) AS n, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM client_purchases p WHERE p.client_id = seen.client_id
      AND p.purchased_at > seen.event_timestamp AND p.purchased_at <= seen.event_timestamp + INTERVAL 720 HOUR)) AS h
  FROM seen GROUP BY s
), means AS (
  SELECT a.s AS first, b.s AS last, sum(c.h) / sum(c.n) AS mean
  FROM scores a JOIN scores b ON a.s <= b.s JOIN scores c ON c.s BETWEEN a.s AND b.s GROUP BY ALL
), least AS (
  SELECT scores.s, first, min(mean) AS mean FROM scores JOIN means ON s BETWEEN first AND last GROUP BY ALL
)
SELECT s AS confidence_score, n AS observations, h AS hits, max(mean) AS chance
FROM scores JOIN least USING (s) GROUP BY ALL
