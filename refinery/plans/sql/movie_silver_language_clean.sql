-- Distinct new payloads with a runtime and quarantined ones, typed, with normalized languages.
WITH chosen AS (
  SELECT DISTINCT movies FROM movie_bronze
  WHERE (status = 'new' AND movies.RunTime IS NOT NULL) OR status = 'quarantined'
)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id,
       movies.Title AS Title,
       movies.Overview AS Overview,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget,
       TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
       TRY_CAST(abs(movies.RunTime) AS INTEGER) AS RunTime,
       CAST(movies.Price AS FLOAT) AS Price,
       lower(regexp_replace(movies.OriginalLanguage, '^\s+|\s+$', '', 'g')) AS OriginalLanguage,
       movies
FROM chosen
