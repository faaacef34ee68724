-- CRM attorney ids with their latest e-mail, record count and last activity.
WITH emails AS (
  SELECT attorney_id, attorney_email,
         row_number() OVER (PARTITION BY attorney_id ORDER BY event_timestamp DESC, attorney_email DESC) AS rn
  FROM crm_records WHERE attorney_email IS NOT NULL)
SELECT c.attorney_id, e.attorney_email, count(*) AS records, max(c.event_timestamp) AS last_seen
FROM crm_records c LEFT JOIN emails e ON e.attorney_id = c.attorney_id AND e.rn = 1
GROUP BY c.attorney_id, e.attorney_email
