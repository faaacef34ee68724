-- (case, client) pairs under two or more e-mails, one row per e-mail.
WITH per_email AS (
  SELECT case_id, client_id, attorney_email, min(event_timestamp) AS first_event,
         max(event_timestamp) AS last_event, count(*) AS events
  FROM case_events GROUP BY ALL)
SELECT * FROM per_email p
WHERE (SELECT count(*) FROM per_email q WHERE q.case_id = p.case_id AND q.client_id = p.client_id) >= 2
