-- CRM records whose time, cut to the second, is after the CRM landing mark.
WITH mark AS (
  SELECT coalesce(max(event_time), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS m
  FROM landing_events WHERE lower(trim(source_system)) = 'salesforce')
SELECT record_id, event_timestamp, case_id, client_id, attorney_id, attorney_email, status,
       case_type, confidence_score, case_last_action
FROM crm_records, mark
WHERE event_timestamp IS NOT NULL AND date_trunc('second', event_timestamp) > mark.m
