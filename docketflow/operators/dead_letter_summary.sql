-- Letters and distinct payloads per reason and UTC day.
SELECT reason, CAST(failed_at AT TIME ZONE 'UTC' AS DATE) AS failed_date,
       count(*) AS letters, count(DISTINCT payload) AS distinct_payloads
FROM failed_payloads GROUP BY ALL
