-- The whole winning row per storage key.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_system, type, case_id, client_id, attorney_email
      ORDER BY version DESC, event_timestamp DESC, source_system DESC, status DESC,
               confidence_score DESC, case_type DESC, case_last_action DESC) AS rn
  FROM case_events)
SELECT source_system, type, case_id, client_id, attorney_email, event_timestamp, status,
       confidence_score, case_type, case_last_action, version
FROM ranked WHERE rn = 1
