-- Product-limit estimate of the quiet time after an event, per type, at 2025-08-25.
WITH times AS (
    SELECT DISTINCT type, case_id, client_id, attorney_email, event_timestamp AS t
    FROM case_events WHERE event_timestamp <= TIMESTAMPTZ '2025-08-25 00:00:00+00'
), spells AS (
    SELECT type, t, lead(t) OVER (PARTITION BY type, case_id, client_id, attorney_email ORDER BY t) AS ended_at FROM times
), ages AS (
    SELECT type, (epoch(coalesce(ended_at, TIMESTAMPTZ '2025-08-25 00:00:00+00')) - epoch(t))::BIGINT // 3600 AS age_hours,
           count(*) AS spells, count(ended_at) AS ended
    FROM spells GROUP BY ALL
), risks AS (
    SELECT *, sum(spells) OVER (PARTITION BY type ORDER BY age_hours DESC)::BIGINT AS at_risk FROM ages
)
SELECT a.type, a.age_hours, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS still_quiet
FROM risks a JOIN risks b ON b.type = a.type AND b.age_hours <= a.age_hours
WHERE a.ended > 0
GROUP BY ALL
