-- Per source: landing mark, canonical mark and landed rows awaiting transformation.
WITH s(source_system) AS (VALUES ('mongo'), ('salesforce')),
lm AS (SELECT s.source_system, coalesce(max(l.event_time), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS landing_mark
       FROM s LEFT JOIN landing_events l ON lower(trim(l.source_system)) = s.source_system GROUP BY 1),
em AS (SELECT s.source_system, coalesce(max(e.event_timestamp), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS canonical_mark
       FROM s LEFT JOIN case_events e ON e.source_system = s.source_system GROUP BY 1)
SELECT lm.source_system, lm.landing_mark, em.canonical_mark,
       (SELECT count(*) FROM landing_events l WHERE lower(trim(l.source_system)) = lm.source_system
          AND l.event_time >= em.canonical_mark) AS pending
FROM lm JOIN em USING (source_system)
