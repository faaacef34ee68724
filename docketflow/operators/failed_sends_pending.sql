-- Reminder keys whose every attempt failed and that are not in the ledger.
WITH per_key AS (
  SELECT type, case_id, client_id, attorney_email, event_timestamp,
         count(*) AS attempts, bool_or(ok) AS any_ok, max(attempted_at) AS last_attempt
  FROM send_attempts GROUP BY ALL),
last_error AS (
  SELECT a.type, a.case_id, a.client_id, a.attorney_email, a.event_timestamp, max(a.error) AS last_error
  FROM send_attempts a JOIN per_key p USING (type, case_id, client_id, attorney_email, event_timestamp)
  WHERE a.attempted_at = p.last_attempt GROUP BY ALL)
SELECT p.type, p.case_id, p.client_id, p.attorney_email, p.event_timestamp, p.attempts, p.last_attempt, e.last_error
FROM per_key p JOIN last_error e USING (type, case_id, client_id, attorney_email, event_timestamp)
WHERE NOT p.any_ok
  AND NOT EXISTS (SELECT 1 FROM reminder_ledger r
    WHERE r.type = p.type AND r.case_id = p.case_id AND r.client_id = p.client_id
      AND r.attorney_email = p.attorney_email AND r.event_timestamp = p.event_timestamp)
