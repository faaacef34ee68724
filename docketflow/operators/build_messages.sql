-- Reminder e-mails for every due key, without the ledger check.
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY type, case_id, client_id, attorney_email
      ORDER BY version DESC, event_timestamp DESC, source_system DESC, status DESC,
               confidence_score DESC, case_type DESC, case_last_action DESC) AS rn,
    max(event_timestamp) OVER (PARTITION BY type, case_id, client_id, attorney_email) AS newest
  FROM case_events),
latest AS (
  SELECT type, case_id, client_id, attorney_email, newest AS event_timestamp,
         status, confidence_score, case_type, case_last_action
  FROM ranked WHERE rn = 1),
timed AS (
  SELECT l.*, coalesce(i.interval_minutes, 60) AS interval_minutes,
    CAST(epoch(TIMESTAMPTZ '2025-08-24 00:00:00+00') - epoch(l.event_timestamp) AS BIGINT) AS age_seconds
  FROM latest l LEFT JOIN reminder_intervals i ON i.type = l.type),
due AS (
  SELECT * FROM timed WHERE age_seconds >= 0 AND age_seconds >= CAST(interval_minutes AS BIGINT) * 60)
SELECT type, case_id, client_id, attorney_email, event_timestamp,
  'noreply@example.com' AS sender, attorney_email AS recipient, 'Follow-up Reminder' AS subject,
  '[REMINDER] Case: ' || case_id || ' for client ' || client_id || ' → Send to ' || attorney_email ||
  ' (last update ' || CAST(((age_seconds + 3) // 6) // 10 AS VARCHAR) || '.' ||
  CAST(((age_seconds + 3) // 6) % 10 AS VARCHAR) || ' mins ago)' AS body
FROM due
