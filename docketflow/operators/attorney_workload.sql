-- Per attorney: open keys, cases, reminders due at 2025-08-24 00:00 UTC, oldest latest time.
WITH latest AS (
  SELECT type, case_id, client_id, attorney_email, max(event_timestamp) AS event_timestamp
  FROM case_events GROUP BY ALL),
timed AS (
  SELECT l.*, coalesce(i.interval_minutes, 60) AS interval_minutes,
    CAST(epoch(TIMESTAMPTZ '2025-08-24 00:00:00+00') - epoch(l.event_timestamp) AS BIGINT) AS age_seconds
  FROM latest l LEFT JOIN reminder_intervals i ON i.type = l.type),
due AS (
  SELECT * FROM timed d WHERE age_seconds >= 0 AND age_seconds >= CAST(interval_minutes AS BIGINT) * 60
    AND NOT EXISTS (SELECT 1 FROM reminder_ledger r
      WHERE r.type = d.type AND r.case_id = d.case_id AND r.client_id = d.client_id
        AND r.attorney_email = d.attorney_email AND r.event_timestamp = d.event_timestamp))
SELECT l.attorney_email, count(*) AS keys, count(DISTINCT l.case_id) AS cases,
       coalesce((SELECT count(*) FROM due d WHERE d.attorney_email = l.attorney_email), 0) AS due,
       min(l.event_timestamp) AS oldest_quiet
FROM latest l GROUP BY l.attorney_email
