-- Budget and revenue per genre id over distinct new payloads.
WITH payloads AS (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new'),
ids AS (
  SELECT DISTINCT movies, TRY_CAST(g.id AS INTEGER) AS genre_id
  FROM (SELECT movies, unnest(movies.genres) AS g FROM payloads)
)
SELECT genre_id, count(*)::BIGINT AS payloads,
       sum(TRY_CAST(trunc(movies.Budget) AS BIGINT))::BIGINT AS total_budget,
       avg(TRY_CAST(trunc(movies.Budget) AS BIGINT)) AS avg_budget,
       sum(TRY_CAST(trunc(movies.Revenue) AS BIGINT))::BIGINT AS total_revenue,
       avg(TRY_CAST(trunc(movies.Revenue) AS BIGINT)) AS avg_revenue
FROM ids GROUP BY genre_id
