-- The flat CRM payload with the score defaulted to 0.0.
SELECT record_id, event_timestamp, case_id, client_id, attorney_id, attorney_email, status,
       case_type, case_last_action, coalesce(confidence_score, CAST(0.0 AS FLOAT)) AS confidence_score
FROM crm_records
