-- The status that each attempt's case had when it was made.
SELECT a.attempt_id, a.case_id, a.client_id, a.attempted_at, a.ok, w.status, w.event_timestamp AS status_time
FROM send_attempts a
LEFT JOIN (
    SELECT a.attempt_id, e.status, e.event_timestamp,
           row_number() OVER (PARTITION BY a.attempt_id ORDER BY e.version DESC, e.event_timestamp DESC,
                              e.source_system DESC, e.status DESC, e.confidence_score DESC, e.case_type DESC,
                              e.case_last_action DESC) AS place
    FROM send_attempts a
    JOIN case_events e ON e.case_id = a.case_id AND e.client_id = a.client_id AND e.event_timestamp <= a.attempted_at
) w ON w.attempt_id = a.attempt_id AND w.place = 1
