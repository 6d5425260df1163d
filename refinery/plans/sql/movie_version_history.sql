-- Every distinct payload per id with copies, first/last load and version.
WITH per AS (
  SELECT movies.Id AS Id, movies, count(*)::BIGINT AS copies,
         min(ingesttime) AS first_ingest, max(ingesttime) AS last_ingest
  FROM movie_bronze WHERE movies.Id IS NOT NULL GROUP BY movies
)
SELECT Id, movies, (rank() OVER (PARTITION BY Id ORDER BY first_ingest))::INTEGER AS version,
       copies, first_ingest, last_ingest
FROM per
