-- Latest state per business key: newest time, attributes of the winning row.
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY type, case_id, client_id, attorney_email
      ORDER BY version DESC, event_timestamp DESC, source_system DESC, status DESC,
               confidence_score DESC, case_type DESC, case_last_action DESC) AS rn,
    max(event_timestamp) OVER (PARTITION BY type, case_id, client_id, attorney_email) AS newest
  FROM case_events)
SELECT type, case_id, client_id, attorney_email, newest AS event_timestamp,
       status, confidence_score, case_type, case_last_action
FROM ranked WHERE rn = 1
