-- Per text column: rows that hold an e-mail address or a phone number.
WITH cells AS (
  SELECT 'case_notes' AS table_name, column_name, v
  FROM (SELECT case_id, client_id, note FROM case_notes)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (case_id, client_id, note))
  UNION ALL
  SELECT 'case_documents' AS table_name, column_name, v
  FROM (SELECT _id, source, type, case_id, client_id, attorney_email, status, case_type, case_last_action FROM case_documents)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (_id, source, type, case_id, client_id, attorney_email, status, case_type, case_last_action))
  UNION ALL
  SELECT 'crm_records' AS table_name, column_name, v
  FROM (SELECT record_id, case_id, client_id, attorney_id, attorney_email, status, case_type, case_last_action FROM crm_records)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (record_id, case_id, client_id, attorney_id, attorney_email, status, case_type, case_last_action))
  UNION ALL
  SELECT 'landing_events' AS table_name, column_name, v
  FROM (SELECT source_system, event FROM landing_events)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (source_system, event))
  UNION ALL
  SELECT 'case_events' AS table_name, column_name, v
  FROM (SELECT source_system, type, case_id, client_id, attorney_email, status, case_type, case_last_action FROM case_events)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (source_system, type, case_id, client_id, attorney_email, status, case_type, case_last_action))
  UNION ALL
  SELECT 'reminder_ledger' AS table_name, column_name, v
  FROM (SELECT type, case_id, client_id, attorney_email FROM reminder_ledger)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (type, case_id, client_id, attorney_email))
  UNION ALL
  SELECT 'send_attempts' AS table_name, column_name, v
  FROM (SELECT type, case_id, client_id, attorney_email, recipient, error FROM send_attempts)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (type, case_id, client_id, attorney_email, recipient, error))
  UNION ALL
  SELECT 'failed_payloads' AS table_name, column_name, v
  FROM (SELECT message_id, payload, reason FROM failed_payloads)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (message_id, payload, reason))
  UNION ALL
  SELECT 'client_purchases' AS table_name, column_name, v
  FROM (SELECT client_id, service FROM client_purchases)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (client_id, service))),
kinds(kind, pattern) AS (VALUES
  ('email', '[A-Za-z0-9._%+''-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
  ('phone', '(^|[^0-9])([0-9]{3}|\([0-9]{3}\))[ .-][0-9]{3}[ .-][0-9]{4}($|[^0-9])'))
SELECT table_name, column_name, kind, count(*) AS total,
  count(*) FILTER (WHERE regexp_matches(v, pattern)) AS affected
FROM cells, kinds GROUP BY ALL
