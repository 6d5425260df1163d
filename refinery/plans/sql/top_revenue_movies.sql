-- Distinct new payloads ranked by truncated revenue; rank <= 100 with ties.
WITH p AS (
  SELECT DISTINCT movies, TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS revenue
  FROM movie_bronze WHERE status = 'new' AND movies.Revenue IS NOT NULL
), ranked AS (
  SELECT movies, revenue, (rank() OVER (ORDER BY revenue DESC))::INTEGER AS rank
  FROM p WHERE revenue IS NOT NULL
)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title, revenue, rank, movies
FROM ranked WHERE rank <= 100
