-- Due reminders of cases that carry the repeat signal.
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
  SELECT * FROM timed WHERE age_seconds >= 0 AND age_seconds >= CAST(interval_minutes AS BIGINT) * 60),
signals AS (
  SELECT case_id, client_id, attorney_email FROM case_events
  GROUP BY case_id, client_id, attorney_email
  HAVING bool_or(source_system = 'mongo' AND status = 'Service Closure')),
crm AS (
  SELECT case_id, client_id, attorney_email, status,
    row_number() OVER (PARTITION BY case_id, client_id, attorney_email
      ORDER BY version DESC, event_timestamp DESC, source_system DESC, status DESC,
               confidence_score DESC, case_type DESC, case_last_action DESC) AS rn
  FROM case_events WHERE source_system = 'salesforce'),
repeat AS (
  SELECT s.case_id, s.client_id, s.attorney_email FROM signals s
  JOIN crm c ON c.case_id = s.case_id AND c.client_id = s.client_id
    AND c.attorney_email = s.attorney_email AND c.rn = 1
  WHERE c.status = 'Likely to Repeat')
SELECT type, case_id, client_id, attorney_email, event_timestamp,
  'noreply@example.com' AS sender, attorney_email AS recipient, 'Follow-up Reminder' AS subject,
  '[REMINDER] Case: ' || case_id || ' for client ' || client_id || ' → Send to ' || attorney_email ||
  ' (last update ' || CAST(((age_seconds + 3) // 6) // 10 AS VARCHAR) || '.' ||
  CAST(((age_seconds + 3) // 6) % 10 AS VARCHAR) || ' mins ago)' AS body
FROM due d
WHERE NOT EXISTS (SELECT 1 FROM reminder_ledger r
  WHERE r.type = d.type AND r.case_id = d.case_id AND r.client_id = d.client_id
    AND r.attorney_email = d.attorney_email AND r.event_timestamp = d.event_timestamp)
  AND EXISTS (SELECT 1 FROM repeat p WHERE p.case_id = d.case_id AND p.client_id = d.client_id
    AND p.attorney_email = d.attorney_email)
