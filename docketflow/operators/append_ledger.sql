-- Ledger rows recorded for every confirmed send attempt.
SELECT type, case_id, client_id, attorney_email, event_timestamp FROM send_attempts WHERE ok
