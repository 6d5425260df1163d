-- Rows and distinct movie ids of every catalogue table, from all readable feed files.
WITH a AS (
  SELECT CASE WHEN coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.movie') = 'ARRAY'
              THEN CAST(json_extract(body, '$.movie') AS JSON[]) ELSE [] END AS records
  FROM movie_files WHERE contains(regexp_extract(file_path, '[^/]*$'), 'movie_')
), r AS (
  SELECT from_json(unnest(records),
    '{"Budget":"DOUBLE","Id":"BIGINT","OriginalLanguage":"VARCHAR","Overview":"VARCHAR","Price":"DOUBLE","Revenue":"DOUBLE",
      "RunTime":"BIGINT","Tagline":"VARCHAR","Title":"VARCHAR","genres":[{"id":"BIGINT","name":"VARCHAR"}]}') AS m
  FROM a
), bronze AS (SELECT m, TRY_CAST(m.Id AS INTEGER) AS id FROM r),
d AS (SELECT DISTINCT m, id FROM bronze),
g AS (SELECT id, m.Title AS title, unnest(m.genres) AS genre FROM bronze),
b AS (SELECT DISTINCT id, title, TRY_CAST(genre.id AS INTEGER) AS genre_id, genre.name AS genre_name FROM g)
SELECT 'movie_bronze' AS table_name, count(*) AS rows, count(DISTINCT id) AS movies FROM bronze
UNION ALL SELECT 'language_silver', count(*), count(DISTINCT id) FROM d
UNION ALL SELECT 'movie_silver', count(*), count(DISTINCT id) FROM d WHERE m.RunTime IS NOT NULL
UNION ALL SELECT 'movie_gold', count(*), count(DISTINCT id) FROM d WHERE m.RunTime IS NOT NULL
UNION ALL SELECT 'budget_silver', count(*), count(DISTINCT id) FROM d WHERE m.Budget IS NOT NULL
UNION ALL SELECT 'budget_quarantine', count(*), count(DISTINCT id) FROM d WHERE trunc(m.Budget) < 1000000
UNION ALL SELECT 'genre_silver', count(*), count(DISTINCT id) FROM g
UNION ALL SELECT 'movie_genre_bridge', count(*), count(DISTINCT id) FROM b
