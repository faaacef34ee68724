-- Greatest landed time per known source, 2000-01-01 when none.
SELECT s.source_system, coalesce(max(l.event_time), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark
FROM (VALUES ('mongo'), ('salesforce')) s(source_system)
LEFT JOIN landing_events l ON lower(trim(l.source_system)) = s.source_system
GROUP BY s.source_system
