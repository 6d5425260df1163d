-- One-row audit under the budget floor.
WITH uniq AS (
  SELECT DISTINCT movies, TRY_CAST(trunc(movies.Budget) AS BIGINT) AS budget
  FROM movie_bronze WHERE status = 'new'
)
SELECT (SELECT count(*) FROM movie_bronze WHERE status = 'new')::BIGINT AS total_rows,
       count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE budget >= 1000000)::BIGINT AS clean_rows,
       count(*) FILTER (WHERE budget < 1000000)::BIGINT AS quarantined_rows,
       count(*) FILTER (WHERE budget IS NULL)::BIGINT AS unrouted_rows
FROM uniq
