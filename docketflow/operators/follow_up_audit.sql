-- Expected reminders up to 2025-09-10 00:00 UTC: when due, when sent, and the outcome.
WITH points AS (
  SELECT DISTINCT type, case_id, client_id, attorney_email, event_timestamp FROM case_events),
timed AS (
  SELECT p.*, lead(p.event_timestamp) OVER (PARTITION BY p.type, case_id, client_id, attorney_email
                                            ORDER BY p.event_timestamp) AS next_time,
    p.event_timestamp + to_minutes(greatest(coalesce(i.interval_minutes, 60), 0)) AS due_at
  FROM points p LEFT JOIN reminder_intervals i ON i.type = p.type),
sent AS (
  SELECT type, case_id, client_id, attorney_email, event_timestamp, min(attempted_at) AS sent_at
  FROM send_attempts WHERE ok AND attempted_at <= TIMESTAMPTZ '2025-09-10 00:00:00+00' GROUP BY ALL),
known AS (SELECT DISTINCT *, true AS recorded FROM reminder_ledger)
SELECT type, case_id, client_id, attorney_email, event_timestamp, due_at, sent_at,
  CASE WHEN sent_at < due_at THEN 'early'
       WHEN sent_at <= due_at + INTERVAL 5 MINUTE THEN 'on_time'
       WHEN sent_at IS NOT NULL THEN 'late'
       WHEN recorded THEN 'recorded' ELSE 'missing' END AS outcome
FROM timed
LEFT JOIN sent USING (type, case_id, client_id, attorney_email, event_timestamp)
LEFT JOIN known USING (type, case_id, client_id, attorney_email, event_timestamp)
WHERE due_at <= TIMESTAMPTZ '2025-09-10 00:00:00+00' AND (next_time IS NULL OR next_time > due_at)
