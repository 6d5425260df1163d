-- Distinct new payloads per original language and genre id.
WITH payloads AS (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new'),
ids AS (
  SELECT DISTINCT movies, TRY_CAST(g.id AS INTEGER) AS genre_id
  FROM (SELECT movies, unnest(movies.genres) AS g FROM payloads)
)
SELECT movies.OriginalLanguage AS OriginalLanguage, genre_id, count(*)::BIGINT AS payloads
FROM ids GROUP BY ALL
