-- The warehouse's tables and latest-state view when they start from the
-- folder's tables: the four tables backed by a folder table exist already,
-- the outbox and the send results are created empty, and the view holds one
-- row per business key of the history.
SELECT 'source_event' AS table_name, 'table' AS kind, false AS created, 3 AS column_count,
       (SELECT count(*) FROM landing_events) AS row_count
UNION ALL
SELECT 'attorney_events', 'table', false, 11, (SELECT count(*) FROM case_events)
UNION ALL
SELECT 'attorney_reminder', 'table', false, 5, (SELECT count(*) FROM reminder_ledger)
UNION ALL
SELECT 'dead_letters', 'table', false, 6, (SELECT count(*) FROM failed_payloads)
UNION ALL
SELECT 'outbox', 'table', true, 11, 0
UNION ALL
SELECT 'send_results', 'table', true, 9, 0
UNION ALL
SELECT 'vw_reminder_ready', 'view', true, 9,
       (SELECT count(*) FROM (SELECT DISTINCT type, case_id, client_id, attorney_email FROM case_events))
