-- The ledger with each reminder key once.
SELECT DISTINCT type, case_id, client_id, attorney_email, event_timestamp FROM reminder_ledger
