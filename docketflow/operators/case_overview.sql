-- Current state, activity, reminders, purchases and notes of every case with events.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY case_id, client_id
      ORDER BY version DESC, event_timestamp DESC, source_system DESC, status DESC, confidence_score DESC,
               case_type DESC, case_last_action DESC, attorney_email DESC) AS rn,
    min(event_timestamp) OVER w AS first_event, max(event_timestamp) OVER w AS last_event, count(*) OVER w AS events
  FROM case_events WINDOW w AS (PARTITION BY case_id, client_id))
SELECT case_id, client_id, status, case_type, attorney_email, first_event, last_event, events,
  (SELECT count(DISTINCT (l.type, l.attorney_email, l.event_timestamp)) FROM reminder_ledger l
    WHERE l.case_id = r.case_id AND l.client_id = r.client_id) AS reminders,
  (SELECT max(attempted_at) FROM send_attempts a WHERE a.ok AND a.case_id = r.case_id AND a.client_id = r.client_id) AS last_sent,
  (SELECT count(*) FROM client_purchases p WHERE p.client_id = r.client_id) AS purchases,
  (SELECT count(*) FROM case_notes n WHERE n.case_id = r.case_id) AS notes
FROM ranked r WHERE rn = 1
