-- Bursts of activity per case: runs of events that each come less than 24 hours after the one before.
SELECT case_id, client_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS events
FROM (
    SELECT *, sum(fresh) OVER (PARTITION BY case_id, client_id ORDER BY event_timestamp) AS burst
    FROM (
        SELECT case_id, client_id, event_timestamp,
               CASE WHEN event_timestamp < lag(event_timestamp) OVER (PARTITION BY case_id, client_id ORDER BY event_timestamp)
                                           + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS fresh
        FROM case_events
    )
)
GROUP BY case_id, client_id, burst
