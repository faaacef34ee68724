-- Each case's distinct event times with row counts and the gap since the previous one.
WITH t AS (SELECT case_id, event_timestamp, count(*) AS events FROM case_events GROUP BY ALL)
SELECT case_id, event_timestamp, events,
       CAST(epoch(event_timestamp) - epoch(lag(event_timestamp) OVER (PARTITION BY case_id ORDER BY event_timestamp)) AS BIGINT) AS gap_seconds
FROM t
