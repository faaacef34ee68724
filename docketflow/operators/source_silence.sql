-- Hours with less than half of the median of the same hour one to four weeks earlier.
WITH counts AS (
    SELECT lower(trim(source_system)) AS source, date_trunc('hour', event_time) AS hour, count(*) AS n
    FROM landing_events GROUP BY ALL
), hours AS (
    SELECT source, unnest(generate_series((SELECT min(hour) FROM counts), TIMESTAMPTZ '2025-08-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT source FROM counts)
), earlier AS (
    SELECT h.source, h.hour, median(coalesce(c.n, 0)) AS usual
    FROM hours h CROSS JOIN range(1, 5) w(week)
    LEFT JOIN counts c ON c.source = h.source AND c.hour = h.hour - to_hours(168 * w.week::INT)
    GROUP BY ALL
)
SELECT e.source, e.hour, coalesce(c.n, 0) AS rows, e.usual
FROM earlier e LEFT JOIN counts c USING (source, hour)
WHERE e.usual > 0 AND coalesce(c.n, 0) < e.usual / 2
