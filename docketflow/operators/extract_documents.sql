-- Documents whose time, cut to the second, is after the document landing mark.
WITH mark AS (
  SELECT coalesce(max(event_time), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS m
  FROM landing_events WHERE lower(trim(source_system)) = 'mongo')
SELECT d.* FROM case_documents d, mark
WHERE d.event_timestamp IS NOT NULL AND date_trunc('second', d.event_timestamp) > mark.m
