-- Payloads found in two or more bronze rows.
SELECT movies, count(*)::BIGINT AS copies, min(ingesttime) AS first_ingest,
       max(ingesttime) AS last_ingest
FROM movie_bronze GROUP BY movies HAVING count(*) >= 2
