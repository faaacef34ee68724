-- Cases with a document-store closure whose winning CRM row is likely to repeat.
WITH signals AS (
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
SELECT * FROM repeat
