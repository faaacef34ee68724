-- Storage keys whose highest version is held by two or more distinct rows.
WITH d AS (SELECT DISTINCT * FROM case_events),
top AS (SELECT source_system, type, case_id, client_id, attorney_email, max(version) AS version
        FROM d GROUP BY ALL)
SELECT t.source_system, t.type, t.case_id, t.client_id, t.attorney_email, t.version, count(*) AS rows
FROM top t JOIN d USING (source_system, type, case_id, client_id, attorney_email, version)
GROUP BY ALL HAVING count(*) >= 2
