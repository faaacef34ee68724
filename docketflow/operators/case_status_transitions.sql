-- Each change of a case's status between consecutive event times; the status
-- at a time is that of the case's winning row at that time.
WITH ranked AS (
  SELECT case_id, event_timestamp, status,
    row_number() OVER (PARTITION BY case_id, event_timestamp
      ORDER BY version DESC, source_system DESC, status DESC,
               confidence_score DESC, case_type DESC, case_last_action DESC) AS rn
  FROM case_events WHERE event_timestamp IS NOT NULL),
points AS (SELECT case_id, event_timestamp, status FROM ranked WHERE rn = 1),
seq AS (
  SELECT case_id, event_timestamp, status,
    lag(status) OVER w AS from_status, lag(event_timestamp) OVER w AS previous_at
  FROM points WINDOW w AS (PARTITION BY case_id ORDER BY event_timestamp))
SELECT case_id, event_timestamp AS changed_at, from_status, status AS to_status, previous_at
FROM seq WHERE previous_at IS NOT NULL AND from_status IS DISTINCT FROM status
