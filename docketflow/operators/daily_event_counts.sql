-- Canonical rows, distinct cases and attorneys per UTC day, source and type.
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, source_system, type,
       count(*) AS events, count(DISTINCT case_id) AS cases, count(DISTINCT attorney_email) AS attorneys
FROM case_events GROUP BY ALL
