-- Runs of event times with the same attorney in charge, per case.
WITH moments AS (
    SELECT case_id, client_id, event_timestamp, count(*) AS n,
           first(trim(lower(attorney_email), ' ') ORDER BY version DESC, event_timestamp DESC, source_system DESC,
                 status DESC, confidence_score DESC, case_type DESC, case_last_action DESC,
                 trim(lower(attorney_email), ' ') DESC) AS attorney
    FROM case_events GROUP BY ALL
), marked AS (
    SELECT *, attorney IS DISTINCT FROM lag(attorney) OVER (PARTITION BY case_id, client_id ORDER BY event_timestamp) AS changed
    FROM moments
), runs AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY case_id, client_id ORDER BY event_timestamp) AS run FROM marked
)
SELECT case_id, client_id, any_value(attorney) AS attorney, min(event_timestamp) AS assigned_from,
       lead(min(event_timestamp)) OVER (PARTITION BY case_id, client_id ORDER BY run) AS assigned_until,
       sum(n)::BIGINT AS events
FROM runs GROUP BY case_id, client_id, run
