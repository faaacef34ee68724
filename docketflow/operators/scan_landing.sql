-- Landing rows at or after their source's canonical mark.
WITH marks AS (
  SELECT s.source_system, coalesce(max(e.event_timestamp), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS mark
  FROM (VALUES ('mongo'), ('salesforce')) s(source_system)
  LEFT JOIN case_events e ON e.source_system = s.source_system
  GROUP BY s.source_system)
SELECT l.source_system, l.event_time, l.event
FROM landing_events l JOIN marks m ON lower(trim(l.source_system)) = m.source_system
WHERE l.event_time >= m.mark
