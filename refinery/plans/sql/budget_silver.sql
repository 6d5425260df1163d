-- Distinct new payloads with a budget; sub-floor budgets raised to 1,000,000.
WITH rows AS (
  SELECT DISTINCT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS movie_title,
         TRY_CAST(trunc(movies.Budget) AS BIGINT) AS budget, movies
  FROM movie_bronze WHERE status = 'new'
)
SELECT movie_id, movie_title, greatest(budget, 1000000)::BIGINT AS budget, movies
FROM rows WHERE budget IS NOT NULL
ORDER BY movie_id ASC NULLS FIRST
