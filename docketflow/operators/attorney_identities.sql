-- Every spelling of an attorney's e-mail with its person and the number of that person's spellings.
WITH RECURSIVE records AS (
  SELECT DISTINCT attorney_id, lower(trim(attorney_email, ' ')) AS plain
  FROM crm_records WHERE trim(attorney_email, ' ') <> ''
), shared AS (
  SELECT DISTINCT a.attorney_id AS a, b.attorney_id AS b FROM records a JOIN records b USING (plain)
), reach AS (
  SELECT a, b FROM shared
  UNION
  SELECT r.a, s.b FROM reach r JOIN shared s ON s.a = r.b
), people AS (
  SELECT plain, min(b) AS person FROM records JOIN reach ON a = attorney_id GROUP BY plain
), spelled AS (
  SELECT attorney_email, lower(trim(attorney_email, ' ')) AS plain
  FROM (SELECT attorney_email FROM crm_records UNION SELECT attorney_email FROM case_events)
  WHERE trim(attorney_email, ' ') <> ''
)
SELECT attorney_email, coalesce(person, plain) AS person,
       count(*) OVER (PARTITION BY person IS NULL, coalesce(person, plain)) AS spellings
FROM spelled LEFT JOIN people USING (plain)
