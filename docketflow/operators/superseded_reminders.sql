-- Sent reminders whose business key has a strictly newer latest time.
WITH latest AS (
  SELECT type, case_id, client_id, attorney_email, max(event_timestamp) AS latest_at
  FROM case_events GROUP BY ALL),
sent AS (SELECT DISTINCT * FROM reminder_ledger)
SELECT s.type, s.case_id, s.client_id, s.attorney_email, s.event_timestamp AS reminded_at, l.latest_at
FROM sent s JOIN latest l USING (type, case_id, client_id, attorney_email)
WHERE l.latest_at > s.event_timestamp
