-- Latest-state rows whose reminder key is not in the ledger.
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
  FROM ranked WHERE rn = 1)
SELECT * FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM reminder_ledger r
  WHERE r.type = l.type AND r.case_id = l.case_id AND r.client_id = l.client_id
    AND r.attorney_email = l.attorney_email AND r.event_timestamp = l.event_timestamp)
