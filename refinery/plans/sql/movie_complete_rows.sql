-- Typed new rows with no NULL or NaN in the typed columns, before deduplication.
WITH typed AS (
  SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title,
         movies.Overview AS Overview,
         TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget,
         TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
         TRY_CAST(movies.RunTime AS INTEGER) AS RunTime,
         CAST(movies.Price AS FLOAT) AS Price, movies
  FROM movie_bronze WHERE status = 'new'
)
SELECT * FROM typed
WHERE movie_id IS NOT NULL AND Title IS NOT NULL AND Overview IS NOT NULL
  AND Budget IS NOT NULL AND Revenue IS NOT NULL AND RunTime IS NOT NULL
  AND Price IS NOT NULL AND NOT isnan(Price)
