-- Rows and distinct payloads per source, status as stored and UTC load date.
SELECT datasource, status, CAST(timezone('UTC', ingesttime) AS DATE) AS ingest_date,
       count(*)::BIGINT AS rows, count(DISTINCT movies)::BIGINT AS payloads
FROM movie_bronze GROUP BY ALL
