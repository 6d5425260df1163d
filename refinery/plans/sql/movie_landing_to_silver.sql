-- Distinct records with a runtime from all readable feed files (name contains 'movie_').
WITH a AS (
  SELECT CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.movie') = 'ARRAY'
              THEN CAST(json_extract(body, '$.movie') AS JSON[]) ELSE [] END AS records
  FROM movie_files WHERE contains(regexp_extract(file_path, '[^/]*$'), 'movie_')
), r AS (
  SELECT from_json(unnest(records),
    '{"Budget":"DOUBLE","Id":"BIGINT","OriginalLanguage":"VARCHAR","Overview":"VARCHAR","Price":"DOUBLE","Revenue":"DOUBLE",
      "RunTime":"BIGINT","Tagline":"VARCHAR","Title":"VARCHAR","genres":[{"id":"BIGINT","name":"VARCHAR"}]}') AS movies
  FROM a
), d AS (SELECT DISTINCT movies FROM r WHERE movies.RunTime IS NOT NULL)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title, movies.Overview AS Overview,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget, TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
       CAST(abs(movies.RunTime) AS INTEGER) AS RunTime, CAST(movies.Price AS FLOAT) AS Price, movies
FROM d
