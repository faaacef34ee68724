-- Documents at or before the document landing mark whose _id never landed.
WITH mark AS (
  SELECT coalesce(max(event_time), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS m
  FROM landing_events WHERE lower(trim(source_system)) = 'mongo'),
landed AS (
  SELECT json_extract_string(event, '$._id') AS _id FROM landing_events
  WHERE json_valid(event) AND json_type(event) = 'OBJECT' AND json_type(event, '$._id') = 'VARCHAR')
SELECT d._id, d.event_timestamp FROM case_documents d, mark
WHERE d.event_timestamp IS NOT NULL AND date_trunc('second', d.event_timestamp) <= mark.m
  AND d._id NOT IN (SELECT _id FROM landed WHERE _id IS NOT NULL)
