-- What followed each delivered reminder: the case's next event and the client's next purchase.
SELECT s.*,
       (SELECT min(e.event_timestamp) FROM case_events e
        WHERE e.case_id = s.case_id AND e.client_id = s.client_id AND e.event_timestamp > s.sent_at) AS next_event_at,
       (SELECT min(p.purchased_at) FROM client_purchases p
        WHERE p.client_id = s.client_id AND p.purchased_at > s.sent_at) AS next_purchase_at
FROM (
    SELECT type, case_id, client_id, attorney_email, event_timestamp, min(attempted_at) AS sent_at
    FROM send_attempts WHERE ok GROUP BY ALL
) s
