-- Daily delivery report of the mail sender.
SELECT CAST(attempted_at AT TIME ZONE 'UTC' AS DATE) AS attempt_date,
       count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed,
       count(DISTINCT (type, case_id, client_id, attorney_email, event_timestamp)) AS keys,
       count(DISTINCT (type, case_id, client_id, attorney_email, event_timestamp)) FILTER (WHERE ok) AS delivered_keys
FROM send_attempts GROUP BY ALL
