-- Greatest canonical time per known source, 2000-01-01 when none.
SELECT s.source_system, coalesce(max(e.event_timestamp), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark
FROM (VALUES ('mongo'), ('salesforce')) s(source_system)
LEFT JOIN case_events e ON e.source_system = s.source_system
GROUP BY s.source_system
