-- Ids with two or more distinct payloads among new rows.
WITH payloads AS (
  SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new' AND movies.Id IS NOT NULL
)
SELECT movies.Id AS Id, count(*)::BIGINT AS payloads,
       count(DISTINCT movies.Title)::BIGINT AS titles
FROM payloads GROUP BY movies.Id HAVING count(*) >= 2
