-- Distinct new payloads without a runtime, typed.
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title,
       movies.Overview AS Overview,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget,
       TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
       TRY_CAST(movies.RunTime AS INTEGER) AS RunTime,
       CAST(movies.Price AS FLOAT) AS Price, movies
FROM (SELECT DISTINCT movies FROM movie_bronze
      WHERE status = 'new' AND movies.RunTime IS NULL)
