-- Source records dated after 2025-09-01 00:00 UTC.
SELECT 'mongo' AS source, _id AS record_id, event_timestamp FROM case_documents
WHERE event_timestamp > TIMESTAMPTZ '2025-09-01 00:00:00+00'
UNION ALL
SELECT 'salesforce', record_id, event_timestamp FROM crm_records
WHERE event_timestamp > TIMESTAMPTZ '2025-09-01 00:00:00+00'
