-- Event texts found in two or more bronze rows.
SELECT value, count(*)::BIGINT AS copies, count(DISTINCT status)::BIGINT AS statuses,
       min(ingesttime) AS first_ingest, max(ingesttime) AS last_ingest
FROM tracker_bronze GROUP BY value HAVING count(*) >= 2
